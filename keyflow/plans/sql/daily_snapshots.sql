WITH b AS (SELECT CAST(timezone('UTC', min(ts)) AS DATE) AS lo,
                  CAST(timezone('UTC', max(ts)) AS DATE) AS hi
           FROM log_records WHERE topic = 'acct-state'),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
x AS (SELECT d.day, r.*, row_number() OVER (PARTITION BY d.day, r.key
                                            ORDER BY r."offset" DESC, r.partition DESC) AS rn
      FROM d JOIN (SELECT DISTINCT * FROM log_records WHERE topic = 'acct-state' AND key IS NOT NULL) r ON timezone('UTC', r.ts) < d.day + INTERVAL 1 DAY)
SELECT day, key, value, "offset" FROM x WHERE rn = 1 AND value IS NOT NULL
