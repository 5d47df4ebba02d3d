-- Partner names typed in note insert requests, resolved to the lowest partner id of that exact name.
WITH r AS (
  SELECT seq, replace(list_filter(assignments, lambda p: p.field = 'counteragent_name')[1].value, '''', '"') AS name
  FROM change_requests WHERE action = 'insert' AND target = 'invoice_details_view'),
l AS (SELECT counteragent_name, min(counteragent_id) AS id FROM counteragent
      WHERE counteragent_name IS NOT NULL GROUP BY counteragent_name)
SELECT seq, name AS counteragent_name, CASE WHEN trim(name, ' ') <> '' THEN l.id END AS counteragent_id
FROM r LEFT JOIN l ON r.name = l.counteragent_name
