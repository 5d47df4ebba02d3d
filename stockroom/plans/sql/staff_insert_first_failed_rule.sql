-- Staff insert requests with the first rule they fail: denied, missing_required, too_long.
WITH r AS (
  SELECT seq, login,
         list_filter(assignments, lambda p: p.field = 'employee_role')[1].value AS ro,
         list_filter(assignments, lambda p: p.field = 'last_name')[1].value AS ln,
         list_filter(assignments, lambda p: p.field = 'first_name')[1].value AS fn,
         list_filter(assignments, lambda p: p.field = 'patronymic')[1].value AS pn
  FROM change_requests WHERE action = 'insert' AND target = 'employee'),
x AS (
  SELECT seq,
         CASE WHEN login <> 'owner' THEN 'denied'
              WHEN coalesce(trim(ro, ' '), '') = '' OR coalesce(trim(ln, ' '), '') = ''
                OR coalesce(trim(fn, ' '), '') = '' OR coalesce(trim(pn, ' '), '') = '' THEN 'missing_required'
              WHEN length(ro) > 25 OR length(ln) > 35 OR length(fn) > 35 OR length(pn) > 35 THEN 'too_long'
         END AS reason
  FROM r)
SELECT seq, reason, reason IS NULL AS passed FROM x
