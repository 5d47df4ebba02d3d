-- The three names of the responsible person in note insert requests, resolved to the lowest employee id.
WITH r AS (
  SELECT seq,
         list_filter(assignments, lambda p: p.field = 'responsible_last_name')[1].value AS ln,
         list_filter(assignments, lambda p: p.field = 'responsible_first_name')[1].value AS fn,
         list_filter(assignments, lambda p: p.field = 'responsible_patronymic')[1].value AS pn
  FROM change_requests WHERE action = 'insert' AND target = 'invoice_details_view'),
l AS (SELECT last_name, first_name, patronymic, min(employee_id) AS id FROM employee
      WHERE last_name IS NOT NULL AND first_name IS NOT NULL AND patronymic IS NOT NULL GROUP BY 1, 2, 3)
SELECT seq, CASE WHEN trim(ln, ' ') <> '' AND trim(fn, ' ') <> '' AND trim(pn, ' ') <> '' THEN l.id END AS employee_id
FROM r LEFT JOIN l ON r.ln = l.last_name AND r.fn = l.first_name AND r.pn = l.patronymic
