-- Note-view edit requests with the supplied fields each role keeps and drops.
WITH c AS (
  SELECT seq,
         CASE login WHEN 'clerk' THEN 'clerk' WHEN 'manager' THEN 'manager' WHEN 'owner' THEN 'owner' END AS role,
         list_transform(list_filter(assignments, lambda p: p.value IS NOT NULL AND p.value <> ''), lambda p: p.field) AS f
  FROM change_requests WHERE action = 'update' AND target = 'invoice_details_view')
SELECT seq,
       CASE WHEN role = 'manager' THEN f
            WHEN role = 'clerk' THEN list_filter(f, lambda x: x = 'status_text')
            ELSE []::VARCHAR[] END AS kept,
       CASE WHEN role = 'manager' THEN []::VARCHAR[]
            WHEN role = 'clerk' THEN list_filter(f, lambda x: x <> 'status_text')
            ELSE f END AS dropped
FROM c
