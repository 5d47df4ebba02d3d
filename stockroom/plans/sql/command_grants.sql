-- Each change request allowed or denied under the three roles' table and column grants.
WITH c AS (
  SELECT seq, action, target,
         CASE login WHEN 'clerk' THEN 'clerk' WHEN 'manager' THEN 'manager' WHEN 'owner' THEN 'owner' END AS role,
         list_transform(list_filter(assignments, lambda p: p.value IS NOT NULL AND p.value <> ''), lambda p: p.field) AS f
  FROM change_requests)
SELECT seq, role,
       coalesce(
         (role = 'clerk' AND target IN ('warehouse', 'room', 'rack', 'shelf', 'details', 'warehouse_details_view')
            AND action IN ('insert', 'update', 'delete'))
         OR (role = 'manager' AND target IN ('invoice', 'invoice_detail', 'invoice_employee', 'invoice_details_view')
            AND action IN ('insert', 'update', 'delete'))
         OR (role = 'owner' AND target IN ('counteragent', 'employee') AND action IN ('insert', 'update', 'delete'))
         OR (role = 'clerk' AND action = 'update' AND target = 'invoice'
            AND len(list_filter(f, lambda x: x <> 'status')) = 0)
         OR (role = 'clerk' AND action = 'update' AND target = 'invoice_details_view'
            AND len(list_filter(f, lambda x: x <> 'status_text')) = 0),
         false) AS allowed
FROM c
