WITH a AS (SELECT DISTINCT * FROM log_records WHERE topic = 'checkout-clicks'
           AND key IS NOT NULL AND value IS NOT NULL),
b AS (SELECT DISTINCT * FROM log_records WHERE topic = 'payments'
           AND key IS NOT NULL AND value IS NOT NULL),
windows AS (SELECT CAST(unnest([0, 1, 2, 5, 10, 100, 1000, 60000, 3600000]) AS BIGINT) AS window_ms),
near AS (SELECT a.partition AS ap, a."offset" AS ao, b.partition AS bp, b."offset" AS bo, abs(epoch_ms(a.ts) - epoch_ms(b.ts)) AS apart
         FROM a JOIN b ON a.key = b.key AND abs(epoch_ms(a.ts) - epoch_ms(b.ts)) <= 3600000)
SELECT window_ms, count(apart) AS pairs, count(DISTINCT (ap, ao)) FILTER (apart IS NOT NULL) AS a_matched,
       count(DISTINCT (bp, bo)) FILTER (apart IS NOT NULL) AS b_matched,
       (SELECT count(*) FROM a) AS a_records, (SELECT count(*) FROM b) AS b_records
FROM windows LEFT JOIN near ON apart <= window_ms GROUP BY window_ms
