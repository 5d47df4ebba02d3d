-- Net stock of each stored part beside its site, room, rack and shelf numbers.
WITH l AS (SELECT DISTINCT invoiceid, detailid, quantity FROM invoice_detail),
s AS (
  SELECT l.detailid,
         sum(CASE WHEN i.type_invoice THEN l.quantity WHEN NOT i.type_invoice THEN -l.quantity END) AS b
  FROM l JOIN (SELECT DISTINCT invoice_id, type_invoice FROM invoice) i ON l.invoiceid = i.invoice_id
  GROUP BY l.detailid),
v AS (
  SELECT DISTINCT d.detail_id, w.warehouse_number, r.room_number, k.rack_number, sh.shelf_number, d.type_detail
  FROM details d
  JOIN shelf sh ON sh.shelf_id = d.shelfid
  JOIN rack k ON k.rack_id = sh.rackid
  JOIN room r ON r.room_id = k.roomid
  JOIN warehouse w ON w.warehouse_id = r.warehouseid)
SELECT v.*, CAST(coalesce(s.b, 0) AS BIGINT) AS balance FROM v LEFT JOIN s ON s.detailid = v.detail_id
