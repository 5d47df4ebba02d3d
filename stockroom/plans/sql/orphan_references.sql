-- Foreign key values that no parent row has, with the child rows that carry them.
SELECT 'room' AS table_name, 'warehouseid' AS column_name, warehouseid AS missing_id, count(*) AS rows FROM room c WHERE warehouseid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM warehouse p WHERE p.warehouse_id = c.warehouseid) GROUP BY warehouseid
UNION ALL
SELECT 'rack' AS table_name, 'roomid' AS column_name, roomid AS missing_id, count(*) AS rows FROM rack c WHERE roomid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM room p WHERE p.room_id = c.roomid) GROUP BY roomid
UNION ALL
SELECT 'shelf' AS table_name, 'rackid' AS column_name, rackid AS missing_id, count(*) AS rows FROM shelf c WHERE rackid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rack p WHERE p.rack_id = c.rackid) GROUP BY rackid
UNION ALL
SELECT 'details' AS table_name, 'shelfid' AS column_name, shelfid AS missing_id, count(*) AS rows FROM details c WHERE shelfid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shelf p WHERE p.shelf_id = c.shelfid) GROUP BY shelfid
UNION ALL
SELECT 'invoice' AS table_name, 'counteragentid' AS column_name, counteragentid AS missing_id, count(*) AS rows FROM invoice c WHERE counteragentid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM counteragent p WHERE p.counteragent_id = c.counteragentid) GROUP BY counteragentid
UNION ALL
SELECT 'invoice_detail' AS table_name, 'invoiceid' AS column_name, invoiceid AS missing_id, count(*) AS rows FROM invoice_detail c WHERE invoiceid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM invoice p WHERE p.invoice_id = c.invoiceid) GROUP BY invoiceid
UNION ALL
SELECT 'invoice_detail' AS table_name, 'detailid' AS column_name, detailid AS missing_id, count(*) AS rows FROM invoice_detail c WHERE detailid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM details p WHERE p.detail_id = c.detailid) GROUP BY detailid
UNION ALL
SELECT 'invoice_employee' AS table_name, 'invoiceid' AS column_name, invoiceid AS missing_id, count(*) AS rows FROM invoice_employee c WHERE invoiceid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM invoice p WHERE p.invoice_id = c.invoiceid) GROUP BY invoiceid
UNION ALL
SELECT 'invoice_employee' AS table_name, 'responsible' AS column_name, responsible AS missing_id, count(*) AS rows FROM invoice_employee c WHERE responsible IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employee p WHERE p.employee_id = c.responsible) GROUP BY responsible
UNION ALL
SELECT 'invoice_employee' AS table_name, 'granted_access' AS column_name, granted_access AS missing_id, count(*) AS rows FROM invoice_employee c WHERE granted_access IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employee p WHERE p.employee_id = c.granted_access) GROUP BY granted_access
