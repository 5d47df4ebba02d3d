-- Rows breaking each rule, per table; tables and rules with none are absent.
SELECT * FROM (
SELECT 'warehouse' AS table_name, 'missing_required' AS rule, count(*) AS violations FROM warehouse WHERE warehouse_id IS NULL OR warehouse_number IS NULL OR address IS NULL
UNION ALL
SELECT 'warehouse', 'duplicate_key', coalesce(sum(n), 0) FROM (SELECT warehouse_id, count(*) AS n FROM warehouse GROUP BY ALL HAVING count(*) > 1) d
UNION ALL
SELECT 'room' AS table_name, 'missing_required' AS rule, count(*) AS violations FROM room WHERE room_id IS NULL OR warehouseid IS NULL OR room_number IS NULL
UNION ALL
SELECT 'room', 'duplicate_key', coalesce(sum(n), 0) FROM (SELECT room_id, count(*) AS n FROM room GROUP BY ALL HAVING count(*) > 1) d
UNION ALL
SELECT 'room', 'unknown_reference', count(*) FROM room c WHERE (warehouseid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM warehouse p WHERE p.warehouse_id = c.warehouseid))
UNION ALL
SELECT 'rack' AS table_name, 'missing_required' AS rule, count(*) AS violations FROM rack WHERE rack_id IS NULL OR roomid IS NULL OR rack_number IS NULL
UNION ALL
SELECT 'rack', 'duplicate_key', coalesce(sum(n), 0) FROM (SELECT rack_id, count(*) AS n FROM rack GROUP BY ALL HAVING count(*) > 1) d
UNION ALL
SELECT 'rack', 'unknown_reference', count(*) FROM rack c WHERE (roomid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM room p WHERE p.room_id = c.roomid))
UNION ALL
SELECT 'shelf' AS table_name, 'missing_required' AS rule, count(*) AS violations FROM shelf WHERE shelf_id IS NULL OR rackid IS NULL OR shelf_number IS NULL
UNION ALL
SELECT 'shelf', 'duplicate_key', coalesce(sum(n), 0) FROM (SELECT shelf_id, count(*) AS n FROM shelf GROUP BY ALL HAVING count(*) > 1) d
UNION ALL
SELECT 'shelf', 'unknown_reference', count(*) FROM shelf c WHERE (rackid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rack p WHERE p.rack_id = c.rackid))
UNION ALL
SELECT 'details' AS table_name, 'missing_required' AS rule, count(*) AS violations FROM details WHERE detail_id IS NULL OR shelfid IS NULL OR weight IS NULL OR type_detail IS NULL
UNION ALL
SELECT 'details', 'duplicate_key', coalesce(sum(n), 0) FROM (SELECT detail_id, count(*) AS n FROM details GROUP BY ALL HAVING count(*) > 1) d
UNION ALL
SELECT 'details', 'unknown_reference', count(*) FROM details c WHERE (shelfid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shelf p WHERE p.shelf_id = c.shelfid))
UNION ALL
SELECT 'counteragent' AS table_name, 'missing_required' AS rule, count(*) AS violations FROM counteragent WHERE counteragent_id IS NULL OR counteragent_name IS NULL OR contact_person IS NULL OR phone_number IS NULL OR address IS NULL
UNION ALL
SELECT 'counteragent', 'too_long', count(*) FROM counteragent WHERE length(counteragent_name) > 128 OR length(contact_person) > 128
UNION ALL
SELECT 'counteragent', 'duplicate_key', coalesce(sum(n), 0) FROM (SELECT counteragent_id, count(*) AS n FROM counteragent GROUP BY ALL HAVING count(*) > 1) d
UNION ALL
SELECT 'employee' AS table_name, 'missing_required' AS rule, count(*) AS violations FROM employee WHERE employee_id IS NULL OR employee_role IS NULL OR last_name IS NULL OR first_name IS NULL OR patronymic IS NULL
UNION ALL
SELECT 'employee', 'too_long', count(*) FROM employee WHERE length(employee_role) > 25 OR length(last_name) > 35 OR length(first_name) > 35 OR length(patronymic) > 35
UNION ALL
SELECT 'employee', 'duplicate_key', coalesce(sum(n), 0) FROM (SELECT employee_id, count(*) AS n FROM employee GROUP BY ALL HAVING count(*) > 1) d
UNION ALL
SELECT 'invoice' AS table_name, 'missing_required' AS rule, count(*) AS violations FROM invoice WHERE invoice_id IS NULL OR counteragentid IS NULL OR date_time IS NULL OR type_invoice IS NULL OR status IS NULL
UNION ALL
SELECT 'invoice', 'duplicate_key', coalesce(sum(n), 0) FROM (SELECT invoice_id, count(*) AS n FROM invoice GROUP BY ALL HAVING count(*) > 1) d
UNION ALL
SELECT 'invoice', 'unknown_reference', count(*) FROM invoice c WHERE (counteragentid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM counteragent p WHERE p.counteragent_id = c.counteragentid))
UNION ALL
SELECT 'invoice_detail' AS table_name, 'missing_required' AS rule, count(*) AS violations FROM invoice_detail WHERE invoiceid IS NULL OR detailid IS NULL OR quantity IS NULL
UNION ALL
SELECT 'invoice_detail', 'duplicate_key', coalesce(sum(n), 0) FROM (SELECT invoiceid, detailid, count(*) AS n FROM invoice_detail GROUP BY ALL HAVING count(*) > 1) d
UNION ALL
SELECT 'invoice_detail', 'unknown_reference', count(*) FROM invoice_detail c WHERE (invoiceid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM invoice p WHERE p.invoice_id = c.invoiceid)) OR (detailid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM details p WHERE p.detail_id = c.detailid))
UNION ALL
SELECT 'invoice_employee' AS table_name, 'missing_required' AS rule, count(*) AS violations FROM invoice_employee WHERE invoiceid IS NULL OR responsible IS NULL OR granted_access IS NULL OR when_granted IS NULL
UNION ALL
SELECT 'invoice_employee', 'duplicate_key', coalesce(sum(n), 0) FROM (SELECT invoiceid, responsible, count(*) AS n FROM invoice_employee GROUP BY ALL HAVING count(*) > 1) d
UNION ALL
SELECT 'invoice_employee', 'unknown_reference', count(*) FROM invoice_employee c WHERE (invoiceid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM invoice p WHERE p.invoice_id = c.invoiceid)) OR (responsible IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employee p WHERE p.employee_id = c.responsible)) OR (granted_access IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employee p WHERE p.employee_id = c.granted_access))
) x WHERE violations > 0
