WITH s AS (SELECT (SELECT min(requested) FROM lock_requests WHERE requested >= (SELECT make_timestamp(CAST(floor(lo + (hi - lo) * CAST(0.5 AS DOUBLE)) AS BIGINT) * 1000) FROM (SELECT min(epoch_ms(requested)) AS lo, max(epoch_ms(requested)) AS hi FROM lock_requests ))) AS at)
SELECT resource, seq, owner, request_id FROM (
  SELECT r.*, row_number() OVER (PARTITION BY resource ORDER BY seq) AS rn
  FROM (SELECT DISTINCT * FROM lock_requests) r, s
  WHERE r.requested <= s.at AND (r.removed IS NULL OR r.removed > s.at))
WHERE rn = 1
