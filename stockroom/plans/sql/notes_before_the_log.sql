-- The note table before the audit log began: per touched key, the earliest log row's old image.
WITH l AS (SELECT DISTINCT * FROM log_table WHERE table_name = 'invoice'),
k AS (SELECT *, coalesce(CAST(old_values->>'invoice_id' AS BIGINT), CAST(new_values->>'invoice_id' AS BIGINT)) AS key
      FROM l),
f AS (SELECT key, arg_min(action_type, log_id) AS a, arg_min(old_values, log_id) AS o FROM k GROUP BY key)
SELECT * FROM invoice i WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.key = i.invoice_id)
UNION ALL
SELECT coalesce(CAST(o->>'invoice_id' AS BIGINT), key), CAST(o->>'counteragentid' AS BIGINT),
       CAST(o->>'date_time' AS TIMESTAMP), CAST(o->>'type_invoice' AS BOOLEAN), CAST(o->>'status' AS BOOLEAN)
FROM f WHERE a <> 'INSERT'
