SELECT topic, partition,
       min("offset") FILTER (WHERE ts >= (SELECT make_timestamp(CAST(floor(lo + (hi - lo) * CAST(0.5 AS DOUBLE)) AS BIGINT) * 1000) FROM (SELECT min(epoch_ms(ts)) AS lo, max(epoch_ms(ts)) AS hi FROM log_records ))) AS "offset"
FROM log_records GROUP BY topic, partition
