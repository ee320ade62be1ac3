SELECT key, make_timestamp(w * 1000) AS window_start,
       make_timestamp((w + 30000) * 1000) AS window_end, value, ts, partition, "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY key, w ORDER BY "offset" DESC, partition DESC) AS rn
  FROM (SELECT *, (epoch_ms(ts) // 30000) * 30000 AS w FROM (SELECT DISTINCT * FROM log_records WHERE topic = 'acct-state' AND key IS NOT NULL)))
WHERE rn = 1
