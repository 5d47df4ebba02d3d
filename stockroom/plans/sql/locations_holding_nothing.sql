-- Sites, rooms, racks and shelves that no child row names as its parent.
SELECT DISTINCT * FROM (
  SELECT 'warehouse' AS level, warehouse_id AS id FROM warehouse w
  WHERE warehouse_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM room c WHERE c.warehouseid = w.warehouse_id)
  UNION ALL
  SELECT 'room', room_id FROM room r
  WHERE room_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rack c WHERE c.roomid = r.room_id)
  UNION ALL
  SELECT 'rack', rack_id FROM rack k
  WHERE rack_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shelf c WHERE c.rackid = k.rack_id)
  UNION ALL
  SELECT 'shelf', shelf_id FROM shelf s
  WHERE shelf_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM details c WHERE c.shelfid = s.shelf_id)) x
