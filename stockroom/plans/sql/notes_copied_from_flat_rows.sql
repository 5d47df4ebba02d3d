-- Every stored line x assignment of a note copied as flat rows onto a new note, ids above the stored ones in source-id order.
WITH flat AS (
  SELECT i.invoice_id, i.counteragentid, i.date_time, i.type_invoice, i.status,
         l.detailid, l.quantity, a.responsible, a.granted_access, a.when_granted
  FROM invoice i
  JOIN invoice_detail l ON l.invoiceid = i.invoice_id
  JOIN invoice_employee a ON a.invoiceid = i.invoice_id),
ids AS (
  SELECT invoice_id, (SELECT max(invoice_id) FROM invoice) + row_number() OVER (ORDER BY invoice_id) AS new_id
  FROM (SELECT DISTINCT invoice_id FROM flat) d)
SELECT ids.new_id AS invoice_id, counteragentid, date_time, type_invoice, status,
       detailid, quantity, responsible, granted_access, when_granted
FROM flat JOIN ids ON flat.invoice_id = ids.invoice_id
