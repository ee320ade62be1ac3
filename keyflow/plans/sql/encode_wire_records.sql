SELECT partition, "offset",
       CASE WHEN key IS NOT NULL THEN unhex(lpad(hex(CAST(key AS BIGINT) & 4294967295), 8, '0')) END AS key_bytes,
       encode(value) AS value_bytes
FROM (SELECT DISTINCT * FROM log_records WHERE topic = 'acct-state')
