-- Notes the note view drops, with the reasons.
SELECT * FROM (
  SELECT i.invoice_id,
         NOT EXISTS (SELECT 1 FROM invoice_detail l JOIN details d ON d.detail_id = l.detailid
                     WHERE l.invoiceid = i.invoice_id) AS no_line,
         NOT EXISTS (SELECT 1 FROM invoice_employee a JOIN employee e ON e.employee_id = a.responsible
                     WHERE a.invoiceid = i.invoice_id) AS no_assignment,
         NOT EXISTS (SELECT 1 FROM counteragent c WHERE c.counteragent_id = i.counteragentid) AS unknown_partner
  FROM (SELECT DISTINCT invoice_id, counteragentid FROM invoice) i) x
WHERE no_line OR no_assignment OR unknown_partner
