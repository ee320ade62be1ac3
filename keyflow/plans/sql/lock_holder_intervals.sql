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
SELECT resource, seq, owner, request_id, granted AS held_from,
       CASE WHEN removed IS NOT NULL THEN greatest(removed, requested) END AS held_until
FROM grants WHERE granted IS NOT NULL
