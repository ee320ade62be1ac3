WITH d AS (SELECT DISTINCT * FROM log_records),
pp AS (SELECT topic, partition, count(*) AS n FROM d GROUP BY topic, partition),
t AS (SELECT topic, sum(n) AS records, count(*) AS partitions FROM pp GROUP BY topic),
lp AS (SELECT topic, partition, n FROM (
  SELECT *, row_number() OVER (PARTITION BY topic ORDER BY n DESC, partition ASC) AS rn FROM pp)
  WHERE rn = 1),
hk AS (SELECT topic, key, kn FROM (
  SELECT d.topic, d.key, count(*) AS kn,
         row_number() OVER (PARTITION BY d.topic ORDER BY count(*) DESC, d.key ASC) AS rn
  FROM d JOIN lp ON d.topic = lp.topic AND d.partition = lp.partition
  WHERE d.key IS NOT NULL GROUP BY d.topic, d.key) WHERE rn = 1)
SELECT t.topic, t.partitions, CAST(t.records AS BIGINT) AS records,
       lp.partition AS largest_partition, lp.n / t.records AS largest_share,
       hk.key AS hottest_key, hk.kn / lp.n AS hottest_key_share
FROM t JOIN lp ON t.topic = lp.topic LEFT JOIN hk ON t.topic = hk.topic
