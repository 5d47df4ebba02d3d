-- Part ids named by part delete requests, and whether note lines still hold them.
WITH k AS (
  SELECT DISTINCT CAST(trim(p.value, ' ') AS BIGINT) AS detail_id
  FROM (SELECT unnest(conditions) AS p FROM change_requests
        WHERE action = 'delete' AND target = 'warehouse_details_view') u
  WHERE p.field = 'detail_id' AND regexp_full_match(trim(p.value, ' '), '[+-]?[0-9]+')),
c AS (SELECT detailid, count(*) AS n FROM invoice_detail GROUP BY detailid)
SELECT k.detail_id, c.n IS NOT NULL AS referenced, coalesce(c.n, 0) AS lines
FROM k LEFT JOIN c ON c.detailid = k.detail_id
