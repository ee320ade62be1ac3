SELECT claim_id, coalesce(lower(request_id) = lower(claimant), false) AS holds,
       request_id AS holder_id FROM (
  SELECT c.claim_id, c.claimant, r.request_id,
         row_number() OVER (PARTITION BY c.claim_id ORDER BY r.seq) AS rn
  FROM lock_claims c LEFT JOIN (SELECT DISTINCT * FROM lock_requests) r
    ON r.resource = c.resource AND r.requested <= c.at AND (r.removed IS NULL OR r.removed > c.at))
WHERE rn = 1
