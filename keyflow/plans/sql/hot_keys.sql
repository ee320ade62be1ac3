WITH d AS (SELECT DISTINCT * FROM log_records),
tot AS (SELECT topic, count(*) AS n FROM d GROUP BY topic),
c AS (SELECT topic, key, count(*) AS records FROM d WHERE key IS NOT NULL GROUP BY topic, key),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key ASC) AS rank FROM c)
SELECT r.topic, CAST(r.rank AS INTEGER) AS rank, r.key, r.records, r.records / tot.n AS share
FROM r JOIN tot ON r.topic = tot.topic WHERE r.rank <= 10
