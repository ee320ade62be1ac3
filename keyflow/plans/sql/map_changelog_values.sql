SELECT key, partition, "offset", ts,
       CASE WHEN value IS NOT NULL THEN substr(value, instr(value, '_') + 1) END AS value
FROM (SELECT DISTINCT * FROM log_records WHERE topic = 'acct-state' AND key IS NOT NULL)
