-- The last accepted edit of every note that the oldest note view shows.
WITH shown AS (
    SELECT invoice_id FROM invoice
    WHERE invoice_id IN (SELECT invoiceid FROM invoice_detail JOIN details ON detailid = detail_id)
      AND invoice_id IN (SELECT invoiceid FROM invoice_employee JOIN employee ON responsible = employee_id)
)
SELECT invoice_id, edit_id, counteragentid, date_time, type_invoice, status, detailid, quantity,
       responsible, granted_access, when_granted
FROM note_edits
WHERE invoice_id IN (SELECT invoice_id FROM shown)
  AND counteragentid IN (SELECT counteragent_id FROM counteragent)
  AND detailid IN (SELECT detail_id FROM details)
  AND responsible IN (SELECT employee_id FROM employee)
  AND granted_access IN (SELECT employee_id FROM employee)
  AND date_time IS NOT NULL AND type_invoice IS NOT NULL AND status IS NOT NULL
  AND quantity IS NOT NULL AND when_granted IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY edit_id DESC) = 1
