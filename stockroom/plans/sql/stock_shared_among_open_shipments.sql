-- Stock on hand shared among outgoing notes in progress, oldest first.
WITH l AS (
  SELECT invoiceid, detailid AS detail_id, coalesce(sum(quantity), 0) AS q
  FROM (SELECT DISTINCT invoiceid, detailid, quantity FROM invoice_detail) GROUP BY ALL),
m AS (SELECT * FROM l JOIN (SELECT DISTINCT * FROM invoice) i ON l.invoiceid = i.invoice_id),
s AS (
  SELECT detail_id, greatest(0, sum(CASE WHEN type_invoice THEN q ELSE -q END)) AS stock
  FROM m WHERE status GROUP BY detail_id),
d AS (
  SELECT invoice_id, detail_id, q, sum(q) OVER (PARTITION BY detail_id ORDER BY date_time, invoice_id) - q AS before
  FROM m WHERE NOT type_invoice AND NOT coalesce(status, false) AND q > 0)
SELECT invoice_id, detail_id, CAST(q AS BIGINT) AS wanted,
       CAST(greatest(0, least(q, coalesce(stock, 0) - before)) AS BIGINT) AS covered,
       CAST(q - greatest(0, least(q, coalesce(stock, 0) - before)) AS BIGINT) AS missing
FROM d LEFT JOIN s USING (detail_id)
