SELECT key, partition, "offset", ts,
       lag(value) OVER (PARTITION BY key ORDER BY "offset", partition) AS old_value, value
FROM (SELECT DISTINCT * FROM log_records WHERE topic = 'acct-state' AND key IS NOT NULL)
