WITH s AS (SELECT DISTINCT * FROM log_records WHERE topic = 'checkout-clicks'
                AND key IS NOT NULL AND value IS NOT NULL),
t AS (SELECT key, value FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, partition DESC) AS rn
  FROM (SELECT DISTINCT * FROM log_records WHERE topic = 'customer-tier' AND key IS NOT NULL)) WHERE rn = 1 AND value IS NOT NULL)
SELECT s.key, s.partition, s."offset", s.ts, t.value AS table_value,
       s.value || coalesce(t.value, 'null') AS value
FROM s LEFT JOIN t ON s.key = t.key
