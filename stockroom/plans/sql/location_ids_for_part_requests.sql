-- Location numbers of part insert requests, resolved level by level within the parent found above.
WITH raw AS (
  SELECT seq,
         trim(list_filter(assignments, lambda p: p.field = 'warehouse_number')[1].value, ' ') AS wn,
         trim(list_filter(assignments, lambda p: p.field = 'room_number')[1].value, ' ') AS rn,
         trim(list_filter(assignments, lambda p: p.field = 'rack_number')[1].value, ' ') AS kn,
         trim(list_filter(assignments, lambda p: p.field = 'shelf_number')[1].value, ' ') AS sn
  FROM change_requests WHERE action = 'insert' AND target = 'warehouse_details_view'),
r AS (
  SELECT seq,
         CASE WHEN regexp_full_match(wn, '[+-]?[0-9]+') THEN TRY_CAST(wn AS INTEGER) END AS wn,
         CASE WHEN regexp_full_match(rn, '[+-]?[0-9]+') THEN TRY_CAST(rn AS INTEGER) END AS rn,
         CASE WHEN regexp_full_match(kn, '[+-]?[0-9]+') THEN TRY_CAST(kn AS INTEGER) END AS kn,
         CASE WHEN regexp_full_match(sn, '[+-]?[0-9]+') THEN TRY_CAST(sn AS INTEGER) END AS sn
  FROM raw),
w AS (SELECT warehouse_number, min(warehouse_id) AS id FROM warehouse GROUP BY 1),
ro AS (SELECT warehouseid, room_number, min(room_id) AS id FROM room GROUP BY 1, 2),
ra AS (SELECT roomid, rack_number, min(rack_id) AS id FROM rack GROUP BY 1, 2),
sh AS (SELECT rackid, shelf_number, min(shelf_id) AS id FROM shelf GROUP BY 1, 2)
SELECT r.seq, w.id AS warehouse_id, ro.id AS room_id, ra.id AS rack_id, sh.id AS shelf_id
FROM r
LEFT JOIN w ON w.warehouse_number = r.wn
LEFT JOIN ro ON ro.warehouseid = w.id AND ro.room_number = r.rn
LEFT JOIN ra ON ra.roomid = ro.id AND ra.rack_number = r.kn
LEFT JOIN sh ON sh.rackid = ra.id AND sh.shelf_number = r.sn
