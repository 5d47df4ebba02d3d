-- New employee ids for staff insert requests: the k-th by seq gets the largest employee_id plus k.
SELECT seq, (SELECT max(employee_id) FROM employee) + row_number() OVER (ORDER BY seq) AS employee_id
FROM change_requests WHERE action = 'insert' AND target = 'employee'
