WITH s AS (SELECT DISTINCT * FROM log_records WHERE topic = 'checkout-clicks'
                AND key IS NOT NULL AND value IS NOT NULL),
c AS (SELECT DISTINCT * FROM log_records WHERE topic = 'customer-tier' AND key IS NOT NULL)
SELECT key, partition, "offset", ts, cv AS table_value, value || coalesce(cv, 'null') AS value
FROM (SELECT s.*, c.value AS cv,
             row_number() OVER (PARTITION BY s.partition, s."offset"
                                ORDER BY c.ts DESC, c."offset" DESC, c.partition DESC) AS rn
      FROM s LEFT JOIN c ON c.key = s.key AND c.ts <= s.ts)
WHERE rn = 1
