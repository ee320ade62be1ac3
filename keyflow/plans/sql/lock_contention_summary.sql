WITH req AS (SELECT DISTINCT * FROM lock_requests),
ends AS (SELECT *, epoch_ms(requested) AS req_ms,
                CASE WHEN removed IS NULL THEN 9223372036854775807
                     ELSE greatest(epoch_ms(removed), epoch_ms(requested)) END AS end_ms
         FROM req),
heads AS (SELECT *, greatest(req_ms, coalesce(max(end_ms) OVER (PARTITION BY resource ORDER BY seq
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), req_ms)) AS head_ms
          FROM ends),
grants AS (SELECT resource, seq, owner, request_id, requested, removed,
                  CASE WHEN head_ms < end_ms THEN make_timestamp(head_ms * 1000) END AS granted,
                  head_ms > req_ms AS waited
           FROM heads)
SELECT resource, CAST(timezone('UTC', requested) AS DATE) AS day, count(*) AS requests, count(granted) AS granted,
       count(*) FILTER (WHERE waited) AS waited,
       count(*) FILTER (WHERE granted IS NULL AND removed IS NOT NULL) AS abandoned,
       avg(epoch_ms(granted) - epoch_ms(requested)) AS avg_wait_ms,
       max(epoch_ms(granted) - epoch_ms(requested)) AS max_wait_ms,
       max(CASE WHEN removed IS NOT NULL THEN epoch_ms(removed) - epoch_ms(granted) END) AS max_hold_ms
FROM grants GROUP BY resource, CAST(timezone('UTC', requested) AS DATE)
