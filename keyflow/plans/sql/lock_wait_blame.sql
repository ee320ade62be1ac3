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
           FROM heads),
last AS (SELECT epoch_ms(greatest(max(requested), max(removed))) AS n FROM lock_requests),
spans AS (SELECT resource, seq, owner, epoch_ms(requested) AS asked, epoch_ms(granted) AS held,
                 CASE WHEN removed IS NULL THEN n ELSE epoch_ms(greatest(removed, requested)) END AS ended
          FROM grants, last)
SELECT h.resource, h.owner AS holder, w.owner AS waiter,
       CAST(sum(least(coalesce(w.held, w.ended), h.ended) - greatest(w.asked, h.held)) AS BIGINT) AS blocked_ms, count(DISTINCT w.seq) AS requests
FROM spans h JOIN spans w ON h.resource = w.resource AND h.seq <> w.seq AND h.held IS NOT NULL
     AND least(coalesce(w.held, w.ended), h.ended) > greatest(w.asked, h.held)
GROUP BY ALL
