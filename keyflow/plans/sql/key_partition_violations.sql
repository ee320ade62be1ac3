SELECT topic, key, list_sort(list(DISTINCT partition)) AS partitions,
       count(*) AS records
FROM (SELECT DISTINCT topic, partition, "offset", key FROM log_records WHERE key IS NOT NULL)
GROUP BY topic, key HAVING count(DISTINCT partition) >= 2
