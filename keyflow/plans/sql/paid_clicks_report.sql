WITH a AS (SELECT DISTINCT * FROM log_records WHERE topic = 'checkout-clicks'
           AND key IS NOT NULL AND value IS NOT NULL),
b AS (SELECT DISTINCT * FROM log_records WHERE topic = 'payments'
           AND key IS NOT NULL AND value IS NOT NULL),
paid AS (SELECT b.*, a.value AS click, greatest(a.ts, b.ts) AS at
         FROM a JOIN b ON a.key = b.key AND abs(epoch_ms(a.ts) - epoch_ms(b.ts)) <= 1
         WHERE regexp_matches(b.value, '\|pay:[0-9]{1,12}\.[0-9]{2} [A-Z]{3}')
         QUALIFY row_number() OVER (PARTITION BY b.partition, b."offset"
                 ORDER BY abs(epoch_ms(a.ts) - epoch_ms(b.ts)), a.ts, a.partition, a."offset") = 1),
c AS (SELECT DISTINCT * FROM log_records WHERE topic = 'customer-tier' AND key IS NOT NULL),
known AS (SELECT p.*, c.value AS customer FROM paid p LEFT JOIN c ON c.key = p.key AND c.ts <= p.at
          QUALIFY row_number() OVER (PARTITION BY p.partition, p."offset"
                  ORDER BY c.ts DESC NULLS LAST, c."offset" DESC, c.partition DESC) = 1)
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
       CASE WHEN regexp_matches(click, 'click:[^/]*/') THEN regexp_extract(click, 'click:([^/]*)/', 1) ELSE 'null' END AS page,
       CASE WHEN regexp_matches(customer, 'tier=[^;]*;') THEN regexp_extract(customer, 'tier=([^;]*);', 1) ELSE 'null' END AS tier,
       regexp_extract(value, '\|pay:([0-9]{1,12}\.[0-9]{2}) ([A-Z]{3})', 2) AS currency, count(*) AS payments,
       CAST(sum(CAST(regexp_extract(value, '\|pay:([0-9]{1,12}\.[0-9]{2}) ([A-Z]{3})', 1) AS DECIMAL(14, 2))) AS DECIMAL(24, 2)) AS amount
FROM known GROUP BY ALL
