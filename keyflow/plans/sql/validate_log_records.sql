SELECT * FROM (
  SELECT d.topic, d.partition, d."offset",
         CASE WHEN c.topic IS NULL THEN 'unknown_topic'
              WHEN d.partition < 0 OR d.partition >= c.partitions THEN 'bad_partition'
              WHEN d.key IS NULL AND c.cleanup_policy = 'compact' THEN 'null_key' END AS reason
  FROM (SELECT DISTINCT * FROM log_records) d LEFT JOIN topic_config c ON d.topic = c.topic)
WHERE reason IS NOT NULL
