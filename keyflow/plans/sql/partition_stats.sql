WITH d AS (SELECT DISTINCT * FROM log_records),
raw AS (SELECT topic, partition, count(*) AS nrows FROM log_records GROUP BY topic, partition)
SELECT d.topic, d.partition, count(*) AS records, any_value(raw.nrows) - count(*) AS redelivered,
       min(d."offset") AS min_offset, max(d."offset") AS max_offset, min(d.ts) AS min_ts,
       max(d.ts) AS max_ts, count(*) FILTER (WHERE d.key IS NULL) AS null_keys,
       count(*) FILTER (WHERE d.value IS NULL) AS deletes, count(DISTINCT d.key) AS distinct_keys
FROM d JOIN raw ON d.topic = raw.topic AND d.partition = raw.partition
GROUP BY d.topic, d.partition
