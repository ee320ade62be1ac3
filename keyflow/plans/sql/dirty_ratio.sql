-- Per compacted topic: records that a later record of their key supersedes, expired deletes, share of both.
WITH recs AS (
  SELECT DISTINCT l.topic, l.partition, l."offset", l.key, l.value, l.ts
  FROM log_records l JOIN topic_config c ON c.topic = l.topic AND c.cleanup_policy = 'compact'
), marked AS (
  SELECT r.*, row_number() OVER (PARTITION BY topic, key ORDER BY "offset" DESC, partition DESC) AS from_last
  FROM recs r WHERE key IS NOT NULL
), horizon AS (
  SELECT topic, max(ts) AS h FROM recs GROUP BY topic
), counted AS (
  SELECT m.topic, count(*) AS records, count(*) FILTER (WHERE from_last > 1) AS superseded,
         count(*) FILTER (WHERE from_last = 1 AND value IS NULL
                          AND epoch_ms(ts) < epoch_ms(h) - c.delete_retention_ms) AS expired_deletes
  FROM marked m JOIN horizon USING (topic) JOIN topic_config c ON c.topic = m.topic
  GROUP BY m.topic
)
SELECT topic, records, superseded, expired_deletes,
       (superseded + expired_deletes)::DOUBLE / records AS dirty_ratio
FROM counted
