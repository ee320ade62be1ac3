SELECT key, value, ts, partition, "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, partition DESC) AS rn
  FROM (SELECT DISTINCT * FROM log_records WHERE topic = 'acct-state' AND key IS NOT NULL) WHERE ts <= (SELECT make_timestamp(CAST(floor(lo + (hi - lo) * CAST(0.5 AS DOUBLE)) AS BIGINT) * 1000) FROM (SELECT min(epoch_ms(ts)) AS lo, max(epoch_ms(ts)) AS hi FROM log_records WHERE topic = 'acct-state')))
WHERE rn = 1 AND value IS NOT NULL
