WITH a1 AS (SELECT key, value FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, partition DESC) AS rn
  FROM (SELECT DISTINCT * FROM log_records WHERE topic = 'acct-state' AND key IS NOT NULL) WHERE ts <= (SELECT make_timestamp(CAST(floor(lo + (hi - lo) * CAST(0.3333333333333333 AS DOUBLE)) AS BIGINT) * 1000) FROM (SELECT min(epoch_ms(ts)) AS lo, max(epoch_ms(ts)) AS hi FROM log_records WHERE topic = 'acct-state'))) WHERE rn = 1 AND value IS NOT NULL),
a2 AS (SELECT key, value FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, partition DESC) AS rn
  FROM (SELECT DISTINCT * FROM log_records WHERE topic = 'acct-state' AND key IS NOT NULL) WHERE ts <= (SELECT make_timestamp(CAST(floor(lo + (hi - lo) * CAST(0.6666666666666666 AS DOUBLE)) AS BIGINT) * 1000) FROM (SELECT min(epoch_ms(ts)) AS lo, max(epoch_ms(ts)) AS hi FROM log_records WHERE topic = 'acct-state'))) WHERE rn = 1 AND value IS NOT NULL)
SELECT coalesce(a1.key, a2.key) AS key,
       CASE WHEN a1.key IS NULL THEN 'added' WHEN a2.key IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       a1.value AS old_value, a2.value AS new_value
FROM a1 FULL JOIN a2 ON a1.key = a2.key
WHERE a1.key IS NULL OR a2.key IS NULL OR a1.value <> a2.value
