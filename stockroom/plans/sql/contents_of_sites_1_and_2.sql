-- Every room, rack, shelf and part inside sites 1 and 2, with the site it lies in.
WITH ro AS (SELECT room_id, warehouseid AS warehouse_id FROM room WHERE warehouseid IN (1, 2)),
ra AS (SELECT k.rack_id, ro.warehouse_id FROM rack k JOIN ro ON k.roomid = ro.room_id),
sh AS (SELECT s.shelf_id, ra.warehouse_id FROM shelf s JOIN ra ON s.rackid = ra.rack_id),
de AS (SELECT d.detail_id, sh.warehouse_id FROM details d JOIN sh ON d.shelfid = sh.shelf_id)
SELECT DISTINCT * FROM (
  SELECT 'room' AS level, room_id AS id, warehouse_id FROM ro
  UNION ALL SELECT 'rack', rack_id, warehouse_id FROM ra
  UNION ALL SELECT 'shelf', shelf_id, warehouse_id FROM sh
  UNION ALL SELECT 'detail', detail_id, warehouse_id FROM de) x
