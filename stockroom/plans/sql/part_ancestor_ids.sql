-- Every distinct (part, shelf) with the ids of its rack, room and site, null where the chain breaks.
SELECT d.detail_id, d.shelfid AS shelf_id, s.rackid AS rack_id, k.roomid AS room_id, r.warehouseid AS warehouse_id
FROM (SELECT DISTINCT detail_id, shelfid FROM details) d
LEFT JOIN shelf s ON s.shelf_id = d.shelfid
LEFT JOIN rack k ON k.rack_id = s.rackid
LEFT JOIN room r ON r.room_id = k.roomid
