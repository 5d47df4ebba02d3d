-- Rows with a missing required value or a text over its length limit, per table, key, column and rule.
SELECT 'warehouse' AS table_name, coalesce(CAST(warehouse_id AS VARCHAR), '') AS record_key, 'warehouse_id' AS column_name, 'missing_required' AS rule, count(*) AS rows FROM warehouse WHERE warehouse_id IS NULL GROUP BY 2
UNION ALL
SELECT 'warehouse' AS table_name, coalesce(CAST(warehouse_id AS VARCHAR), '') AS record_key, 'warehouse_number' AS column_name, 'missing_required' AS rule, count(*) AS rows FROM warehouse WHERE warehouse_number IS NULL GROUP BY 2
UNION ALL
SELECT 'warehouse' AS table_name, coalesce(CAST(warehouse_id AS VARCHAR), '') AS record_key, 'address' AS column_name, 'missing_required' AS rule, count(*) AS rows FROM warehouse WHERE address IS NULL GROUP BY 2
UNION ALL
SELECT 'room' AS table_name, coalesce(CAST(room_id AS VARCHAR), '') AS record_key, 'room_id' AS column_name, 'missing_required' AS rule, count(*) AS rows FROM room WHERE room_id IS NULL GROUP BY 2
UNION ALL
SELECT 'room' AS table_name, coalesce(CAST(room_id AS VARCHAR), '') AS record_key, 'warehouseid' AS column_name, 'missing_required' AS rule, count(*) AS rows FROM room WHERE warehouseid IS NULL GROUP BY 2
UNION ALL
SELECT 'room' AS table_name, coalesce(CAST(room_id AS VARCHAR), '') AS record_key, 'room_number' AS column_name, 'missing_required' AS rule, count(*) AS rows FROM room WHERE room_number IS NULL GROUP BY 2
UNION ALL
SELECT 'rack' AS table_name, coalesce(CAST(rack_id AS VARCHAR), '') AS record_key, 'rack_id' AS column_name, 'missing_required' AS rule, count(*) AS rows FROM rack WHERE rack_id IS NULL GROUP BY 2
UNION ALL
SELECT 'rack' AS table_name, coalesce(CAST(rack_id AS VARCHAR), '') AS record_key, 'roomid' AS column_name, 'missing_required' AS rule, count(*) AS rows FROM rack WHERE roomid IS NULL GROUP BY 2
UNION ALL
SELECT 'rack' AS table_name, coalesce(CAST(rack_id AS VARCHAR), '') AS record_key, 'rack_number' AS column_name, 'missing_required' AS rule, count(*) AS rows FROM rack WHERE rack_number IS NULL GROUP BY 2
UNION ALL
SELECT 'shelf' AS table_name, coalesce(CAST(shelf_id AS VARCHAR), '') AS record_key, 'shelf_id' AS column_name, 'missing_required' AS rule, count(*) AS rows FROM shelf WHERE shelf_id IS NULL GROUP BY 2
UNION ALL
SELECT 'shelf' AS table_name, coalesce(CAST(shelf_id AS VARCHAR), '') AS record_key, 'rackid' AS column_name, 'missing_required' AS rule, count(*) AS rows FROM shelf WHERE rackid IS NULL GROUP BY 2
UNION ALL
SELECT 'shelf' AS table_name, coalesce(CAST(shelf_id AS VARCHAR), '') AS record_key, 'shelf_number' AS column_name, 'missing_required' AS rule, count(*) AS rows FROM shelf WHERE shelf_number IS NULL GROUP BY 2
UNION ALL
SELECT 'details' AS table_name, coalesce(CAST(detail_id AS VARCHAR), '') AS record_key, 'detail_id' AS column_name, 'missing_required' AS rule, count(*) AS rows FROM details WHERE detail_id IS NULL GROUP BY 2
UNION ALL
SELECT 'details' AS table_name, coalesce(CAST(detail_id AS VARCHAR), '') AS record_key, 'shelfid' AS column_name, 'missing_required' AS rule, count(*) AS rows FROM details WHERE shelfid IS NULL GROUP BY 2
UNION ALL
SELECT 'details' AS table_name, coalesce(CAST(detail_id AS VARCHAR), '') AS record_key, 'weight' AS column_name, 'missing_required' AS rule, count(*) AS rows FROM details WHERE weight IS NULL GROUP BY 2
UNION ALL
SELECT 'details' AS table_name, coalesce(CAST(detail_id AS VARCHAR), '') AS record_key, 'type_detail' AS column_name, 'missing_required' AS rule, count(*) AS rows FROM details WHERE type_detail IS NULL GROUP BY 2
UNION ALL
SELECT 'counteragent' AS table_name, coalesce(CAST(counteragent_id AS VARCHAR), '') AS record_key, 'counteragent_id' AS column_name, 'missing_required' AS rule, count(*) AS rows FROM counteragent WHERE counteragent_id IS NULL GROUP BY 2
UNION ALL
SELECT 'counteragent' AS table_name, coalesce(CAST(counteragent_id AS VARCHAR), '') AS record_key, 'counteragent_name' AS column_name, 'missing_required' AS rule, count(*) AS rows FROM counteragent WHERE counteragent_name IS NULL GROUP BY 2
UNION ALL
SELECT 'counteragent' AS table_name, coalesce(CAST(counteragent_id AS VARCHAR), '') AS record_key, 'contact_person' AS column_name, 'missing_required' AS rule, count(*) AS rows FROM counteragent WHERE contact_person IS NULL GROUP BY 2
UNION ALL
SELECT 'counteragent' AS table_name, coalesce(CAST(counteragent_id AS VARCHAR), '') AS record_key, 'phone_number' AS column_name, 'missing_required' AS rule, count(*) AS rows FROM counteragent WHERE phone_number IS NULL GROUP BY 2
UNION ALL
SELECT 'counteragent' AS table_name, coalesce(CAST(counteragent_id AS VARCHAR), '') AS record_key, 'address' AS column_name, 'missing_required' AS rule, count(*) AS rows FROM counteragent WHERE address IS NULL GROUP BY 2
UNION ALL
SELECT 'counteragent', coalesce(CAST(counteragent_id AS VARCHAR), ''), 'counteragent_name', 'too_long', count(*) FROM counteragent WHERE length(counteragent_name) > 128 GROUP BY 2
UNION ALL
SELECT 'counteragent', coalesce(CAST(counteragent_id AS VARCHAR), ''), 'contact_person', 'too_long', count(*) FROM counteragent WHERE length(contact_person) > 128 GROUP BY 2
UNION ALL
SELECT 'employee' AS table_name, coalesce(CAST(employee_id AS VARCHAR), '') AS record_key, 'employee_id' AS column_name, 'missing_required' AS rule, count(*) AS rows FROM employee WHERE employee_id IS NULL GROUP BY 2
UNION ALL
SELECT 'employee' AS table_name, coalesce(CAST(employee_id AS VARCHAR), '') AS record_key, 'employee_role' AS column_name, 'missing_required' AS rule, count(*) AS rows FROM employee WHERE employee_role IS NULL GROUP BY 2
UNION ALL
SELECT 'employee' AS table_name, coalesce(CAST(employee_id AS VARCHAR), '') AS record_key, 'last_name' AS column_name, 'missing_required' AS rule, count(*) AS rows FROM employee WHERE last_name IS NULL GROUP BY 2
UNION ALL
SELECT 'employee' AS table_name, coalesce(CAST(employee_id AS VARCHAR), '') AS record_key, 'first_name' AS column_name, 'missing_required' AS rule, count(*) AS rows FROM employee WHERE first_name IS NULL GROUP BY 2
UNION ALL
SELECT 'employee' AS table_name, coalesce(CAST(employee_id AS VARCHAR), '') AS record_key, 'patronymic' AS column_name, 'missing_required' AS rule, count(*) AS rows FROM employee WHERE patronymic IS NULL GROUP BY 2
UNION ALL
SELECT 'employee', coalesce(CAST(employee_id AS VARCHAR), ''), 'employee_role', 'too_long', count(*) FROM employee WHERE length(employee_role) > 25 GROUP BY 2
UNION ALL
SELECT 'employee', coalesce(CAST(employee_id AS VARCHAR), ''), 'last_name', 'too_long', count(*) FROM employee WHERE length(last_name) > 35 GROUP BY 2
UNION ALL
SELECT 'employee', coalesce(CAST(employee_id AS VARCHAR), ''), 'first_name', 'too_long', count(*) FROM employee WHERE length(first_name) > 35 GROUP BY 2
UNION ALL
SELECT 'employee', coalesce(CAST(employee_id AS VARCHAR), ''), 'patronymic', 'too_long', count(*) FROM employee WHERE length(patronymic) > 35 GROUP BY 2
UNION ALL
SELECT 'invoice' AS table_name, coalesce(CAST(invoice_id AS VARCHAR), '') AS record_key, 'invoice_id' AS column_name, 'missing_required' AS rule, count(*) AS rows FROM invoice WHERE invoice_id IS NULL GROUP BY 2
UNION ALL
SELECT 'invoice' AS table_name, coalesce(CAST(invoice_id AS VARCHAR), '') AS record_key, 'counteragentid' AS column_name, 'missing_required' AS rule, count(*) AS rows FROM invoice WHERE counteragentid IS NULL GROUP BY 2
UNION ALL
SELECT 'invoice' AS table_name, coalesce(CAST(invoice_id AS VARCHAR), '') AS record_key, 'date_time' AS column_name, 'missing_required' AS rule, count(*) AS rows FROM invoice WHERE date_time IS NULL GROUP BY 2
UNION ALL
SELECT 'invoice' AS table_name, coalesce(CAST(invoice_id AS VARCHAR), '') AS record_key, 'type_invoice' AS column_name, 'missing_required' AS rule, count(*) AS rows FROM invoice WHERE type_invoice IS NULL GROUP BY 2
UNION ALL
SELECT 'invoice' AS table_name, coalesce(CAST(invoice_id AS VARCHAR), '') AS record_key, 'status' AS column_name, 'missing_required' AS rule, count(*) AS rows FROM invoice WHERE status IS NULL GROUP BY 2
UNION ALL
SELECT 'invoice_detail' AS table_name, coalesce(CAST(invoiceid AS VARCHAR), '') || '|' || coalesce(CAST(detailid AS VARCHAR), '') AS record_key, 'invoiceid' AS column_name, 'missing_required' AS rule, count(*) AS rows FROM invoice_detail WHERE invoiceid IS NULL GROUP BY 2
UNION ALL
SELECT 'invoice_detail' AS table_name, coalesce(CAST(invoiceid AS VARCHAR), '') || '|' || coalesce(CAST(detailid AS VARCHAR), '') AS record_key, 'detailid' AS column_name, 'missing_required' AS rule, count(*) AS rows FROM invoice_detail WHERE detailid IS NULL GROUP BY 2
UNION ALL
SELECT 'invoice_detail' AS table_name, coalesce(CAST(invoiceid AS VARCHAR), '') || '|' || coalesce(CAST(detailid AS VARCHAR), '') AS record_key, 'quantity' AS column_name, 'missing_required' AS rule, count(*) AS rows FROM invoice_detail WHERE quantity IS NULL GROUP BY 2
UNION ALL
SELECT 'invoice_employee' AS table_name, coalesce(CAST(invoiceid AS VARCHAR), '') || '|' || coalesce(CAST(responsible AS VARCHAR), '') AS record_key, 'invoiceid' AS column_name, 'missing_required' AS rule, count(*) AS rows FROM invoice_employee WHERE invoiceid IS NULL GROUP BY 2
UNION ALL
SELECT 'invoice_employee' AS table_name, coalesce(CAST(invoiceid AS VARCHAR), '') || '|' || coalesce(CAST(responsible AS VARCHAR), '') AS record_key, 'responsible' AS column_name, 'missing_required' AS rule, count(*) AS rows FROM invoice_employee WHERE responsible IS NULL GROUP BY 2
UNION ALL
SELECT 'invoice_employee' AS table_name, coalesce(CAST(invoiceid AS VARCHAR), '') || '|' || coalesce(CAST(responsible AS VARCHAR), '') AS record_key, 'granted_access' AS column_name, 'missing_required' AS rule, count(*) AS rows FROM invoice_employee WHERE granted_access IS NULL GROUP BY 2
UNION ALL
SELECT 'invoice_employee' AS table_name, coalesce(CAST(invoiceid AS VARCHAR), '') || '|' || coalesce(CAST(responsible AS VARCHAR), '') AS record_key, 'when_granted' AS column_name, 'missing_required' AS rule, count(*) AS rows FROM invoice_employee WHERE when_granted IS NULL GROUP BY 2
