-- Key values held by two or more rows, with how many distinct rows share them.
SELECT 'warehouse' AS table_name, coalesce(CAST(warehouse_id AS VARCHAR), '') AS record_key, sum(n) AS rows, count(*) AS distinct_rows FROM (SELECT warehouse_id, warehouse_number, address, count(*) AS n FROM warehouse GROUP BY ALL) x GROUP BY 2 HAVING sum(n) > 1
UNION ALL
SELECT 'room' AS table_name, coalesce(CAST(room_id AS VARCHAR), '') AS record_key, sum(n) AS rows, count(*) AS distinct_rows FROM (SELECT room_id, warehouseid, room_number, count(*) AS n FROM room GROUP BY ALL) x GROUP BY 2 HAVING sum(n) > 1
UNION ALL
SELECT 'rack' AS table_name, coalesce(CAST(rack_id AS VARCHAR), '') AS record_key, sum(n) AS rows, count(*) AS distinct_rows FROM (SELECT rack_id, roomid, rack_number, count(*) AS n FROM rack GROUP BY ALL) x GROUP BY 2 HAVING sum(n) > 1
UNION ALL
SELECT 'shelf' AS table_name, coalesce(CAST(shelf_id AS VARCHAR), '') AS record_key, sum(n) AS rows, count(*) AS distinct_rows FROM (SELECT shelf_id, rackid, shelf_number, count(*) AS n FROM shelf GROUP BY ALL) x GROUP BY 2 HAVING sum(n) > 1
UNION ALL
SELECT 'details' AS table_name, coalesce(CAST(detail_id AS VARCHAR), '') AS record_key, sum(n) AS rows, count(*) AS distinct_rows FROM (SELECT detail_id, shelfid, weight, type_detail, count(*) AS n FROM details GROUP BY ALL) x GROUP BY 2 HAVING sum(n) > 1
UNION ALL
SELECT 'counteragent' AS table_name, coalesce(CAST(counteragent_id AS VARCHAR), '') AS record_key, sum(n) AS rows, count(*) AS distinct_rows FROM (SELECT counteragent_id, counteragent_name, contact_person, phone_number, address, count(*) AS n FROM counteragent GROUP BY ALL) x GROUP BY 2 HAVING sum(n) > 1
UNION ALL
SELECT 'employee' AS table_name, coalesce(CAST(employee_id AS VARCHAR), '') AS record_key, sum(n) AS rows, count(*) AS distinct_rows FROM (SELECT employee_id, employee_role, last_name, first_name, patronymic, count(*) AS n FROM employee GROUP BY ALL) x GROUP BY 2 HAVING sum(n) > 1
UNION ALL
SELECT 'invoice' AS table_name, coalesce(CAST(invoice_id AS VARCHAR), '') AS record_key, sum(n) AS rows, count(*) AS distinct_rows FROM (SELECT invoice_id, counteragentid, date_time, type_invoice, status, count(*) AS n FROM invoice GROUP BY ALL) x GROUP BY 2 HAVING sum(n) > 1
UNION ALL
SELECT 'invoice_detail' AS table_name, coalesce(CAST(invoiceid AS VARCHAR), '') || '|' || coalesce(CAST(detailid AS VARCHAR), '') AS record_key, sum(n) AS rows, count(*) AS distinct_rows FROM (SELECT invoiceid, detailid, quantity, count(*) AS n FROM invoice_detail GROUP BY ALL) x GROUP BY 2 HAVING sum(n) > 1
UNION ALL
SELECT 'invoice_employee' AS table_name, coalesce(CAST(invoiceid AS VARCHAR), '') || '|' || coalesce(CAST(responsible AS VARCHAR), '') AS record_key, sum(n) AS rows, count(*) AS distinct_rows FROM (SELECT invoiceid, responsible, granted_access, when_granted, count(*) AS n FROM invoice_employee GROUP BY ALL) x GROUP BY 2 HAVING sum(n) > 1
UNION ALL
SELECT 'log_table' AS table_name, coalesce(CAST(log_id AS VARCHAR), '') AS record_key, sum(n) AS rows, count(*) AS distinct_rows FROM (SELECT log_id, table_name, action_type, record_id, action_time, old_values, new_values, count(*) AS n FROM log_table GROUP BY ALL) x GROUP BY 2 HAVING sum(n) > 1
