-- Part types typed in note insert requests, resolved to the lowest detail_id of that exact type.
WITH r AS (
  SELECT seq, list_filter(assignments, lambda p: p.field = 'type_detail')[1].value AS t
  FROM change_requests WHERE action = 'insert' AND target = 'invoice_details_view'),
l AS (SELECT type_detail, min(detail_id) AS id FROM details WHERE type_detail IS NOT NULL GROUP BY type_detail)
SELECT seq, t AS type_detail, CASE WHEN trim(t, ' ') <> '' THEN l.id END AS detail_id
FROM r LEFT JOIN l ON r.t = l.type_detail
