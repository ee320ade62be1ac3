WITH a AS (SELECT DISTINCT * FROM log_records WHERE topic = 'checkout-clicks'
           AND key IS NOT NULL AND value IS NOT NULL),
b AS (SELECT DISTINCT * FROM log_records WHERE topic = 'payments'
           AND key IS NOT NULL AND value IS NOT NULL),
pairs AS (SELECT a.key, a.partition AS a_partition, a."offset" AS a_offset,
                 b.partition AS b_partition, b."offset" AS b_offset,
                 greatest(a.ts, b.ts) AS ts, a.value || b.value AS value
          FROM a JOIN b ON a.key = b.key AND abs(epoch_ms(a.ts) - epoch_ms(b.ts)) <= 1)
SELECT * FROM pairs
