SELECT key, value, ts, partition, "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, partition DESC) AS rn
  FROM (SELECT DISTINCT * FROM log_records WHERE topic = 'acct-state' AND key IS NOT NULL)) WHERE rn = 1 AND value IS NOT NULL
