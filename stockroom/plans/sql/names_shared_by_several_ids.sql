-- Partner names, part types and staff full names held by two or more distinct ids, with the lowest id.
SELECT 'counteragent' AS kind, name, count(*) AS ids, min(id) AS chosen_id
FROM (SELECT DISTINCT counteragent_name AS name, counteragent_id AS id FROM counteragent
      WHERE counteragent_name IS NOT NULL AND counteragent_id IS NOT NULL) c
GROUP BY name HAVING count(*) >= 2
UNION ALL
SELECT 'part', name, count(*), min(id)
FROM (SELECT DISTINCT type_detail AS name, detail_id AS id FROM details
      WHERE type_detail IS NOT NULL AND detail_id IS NOT NULL) d
GROUP BY name HAVING count(*) >= 2
UNION ALL
SELECT 'employee', name, count(*), min(id)
FROM (SELECT DISTINCT last_name || '|' || first_name || '|' || patronymic AS name, employee_id AS id FROM employee
      WHERE last_name IS NOT NULL AND first_name IS NOT NULL AND patronymic IS NOT NULL AND employee_id IS NOT NULL) e
GROUP BY name HAVING count(*) >= 2
