SELECT topic, partition, max("offset") + 1 AS next_offset,
       count(DISTINCT "offset") AS records
FROM log_records GROUP BY topic, partition
