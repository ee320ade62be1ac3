SELECT key, partition, "offset", value, ts AS valid_from,
       lead(ts) OVER (PARTITION BY key ORDER BY ts, "offset", partition) AS valid_to
FROM (SELECT DISTINCT * FROM log_records WHERE topic = 'acct-state' AND key IS NOT NULL)
