-- Each logged note update with the status and date of both images and the time of the change.
SELECT log_id, record_id AS invoice_id,
       CAST(old_values->>'status' AS BOOLEAN) AS old_status,
       CAST(new_values->>'status' AS BOOLEAN) AS new_status,
       CAST(old_values->>'date_time' AS TIMESTAMP) AS old_date_time,
       CAST(new_values->>'date_time' AS TIMESTAMP) AS new_date_time,
       action_time AS change_time
FROM (SELECT DISTINCT * FROM log_table WHERE table_name = 'invoice' AND action_type = 'UPDATE') l
