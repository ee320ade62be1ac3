WITH positions AS (SELECT group_id, topic, partition, next_offset, committed_at, commits FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, partition
                               ORDER BY committed_at DESC, next_offset DESC) AS rn,
         count(*) OVER (PARTITION BY group_id, topic, partition) AS commits
  FROM (SELECT DISTINCT group_id, topic, partition, next_offset, committed_at FROM group_offsets))
  WHERE rn = 1),
offs AS (SELECT DISTINCT topic, partition, "offset" FROM log_records),
lags AS (SELECT p.group_id, p.topic, p.partition, p.next_offset AS position,
                (SELECT max(o."offset") + 1 FROM offs o
                  WHERE o.topic = p.topic AND o.partition = p.partition) AS log_end,
                (SELECT count(*) FROM offs o WHERE o.topic = p.topic AND o.partition = p.partition
                   AND o."offset" >= p.next_offset) AS lag, p.committed_at
         FROM positions p)
SELECT group_id, topic, partition, next_offset, committed_at, commits FROM positions
