-- Every note that moved a part, in time order, with the part's stock after it.
WITH l AS (
  SELECT invoiceid, detailid, coalesce(sum(quantity), 0) AS q
  FROM (SELECT DISTINCT invoiceid, detailid, quantity FROM invoice_detail) GROUP BY ALL),
m AS (
  SELECT l.detailid AS detail_id, i.invoice_id, i.date_time, CASE WHEN i.type_invoice THEN q ELSE -q END AS moved
  FROM l JOIN (SELECT DISTINCT * FROM invoice) i ON l.invoiceid = i.invoice_id)
SELECT detail_id, invoice_id, date_time, CAST(moved AS BIGINT) AS moved,
       CAST(sum(moved) OVER (PARTITION BY detail_id ORDER BY date_time, invoice_id) AS BIGINT) AS balance
FROM m
