-- The note table as of the lower-median note log row, replayed forward from the pre-log state.
WITH l AS (SELECT DISTINCT * FROM log_table WHERE table_name = 'invoice'),
k AS (SELECT *, coalesce(CAST(old_values->>'invoice_id' AS BIGINT), CAST(new_values->>'invoice_id' AS BIGINT)) AS key
      FROM l),
f AS (SELECT key, arg_min(action_type, log_id) AS a, arg_min(old_values, log_id) AS o FROM k GROUP BY key),
base AS (
  SELECT * FROM invoice i WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.key = i.invoice_id)
  UNION ALL
  SELECT coalesce(CAST(o->>'invoice_id' AS BIGINT), key) AS invoice_id, CAST(o->>'counteragentid' AS BIGINT),
         CAST(o->>'date_time' AS TIMESTAMP), CAST(o->>'type_invoice' AS BOOLEAN), CAST(o->>'status' AS BOOLEAN)
  FROM f WHERE a <> 'INSERT'),
ids AS (SELECT log_id, row_number() OVER (ORDER BY log_id) AS rn, count(*) OVER () AS n
        FROM (SELECT DISTINCT log_id FROM l WHERE log_id IS NOT NULL) d),
m AS (SELECT log_id AS m FROM ids WHERE rn = (n + 1) // 2),
kn AS (SELECT *, coalesce(CAST(new_values->>'invoice_id' AS BIGINT), CAST(old_values->>'invoice_id' AS BIGINT)) AS key2
       FROM l WHERE log_id <= (SELECT m FROM m)),
last AS (SELECT key2, arg_max(action_type, log_id) AS a, arg_max(new_values, log_id) AS nv FROM kn GROUP BY key2)
SELECT * FROM base b WHERE NOT EXISTS (SELECT 1 FROM last WHERE last.key2 = b.invoice_id)
UNION ALL
SELECT coalesce(CAST(nv->>'invoice_id' AS BIGINT), key2), CAST(nv->>'counteragentid' AS BIGINT),
       CAST(nv->>'date_time' AS TIMESTAMP), CAST(nv->>'type_invoice' AS BOOLEAN), CAST(nv->>'status' AS BOOLEAN)
FROM last WHERE a <> 'DELETE'
