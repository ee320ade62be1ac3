WITH n AS (SELECT max(ts) AS n FROM log_records)
SELECT d.topic, d.partition, d."offset", d.key, d.value, d.ts
FROM (SELECT DISTINCT * FROM log_records) d LEFT JOIN topic_config c ON d.topic = c.topic, n
WHERE NOT coalesce(c.cleanup_policy = 'delete' AND c.retention_ms IS NOT NULL
                   AND epoch_ms(d.ts) < epoch_ms(n.n) - c.retention_ms, false)
