-- Net stock of each part: quantities on incoming notes minus those on outgoing notes, distinct lines once.
WITH l AS (SELECT DISTINCT invoiceid, detailid, quantity FROM invoice_detail),
s AS (
  SELECT l.detailid,
         sum(CASE WHEN i.type_invoice THEN l.quantity WHEN NOT i.type_invoice THEN -l.quantity END) AS b
  FROM l JOIN (SELECT DISTINCT invoice_id, type_invoice FROM invoice) i ON l.invoiceid = i.invoice_id
  GROUP BY l.detailid)
SELECT d.detail_id, CAST(coalesce(s.b, 0) AS BIGINT) AS balance
FROM (SELECT DISTINCT detail_id FROM details WHERE detail_id IS NOT NULL) d
LEFT JOIN s ON s.detailid = d.detail_id
