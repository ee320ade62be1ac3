WITH sessions AS (
  SELECT group_id, member_id, min(ts) AS session_start,
         max(ts) + INTERVAL 15000 MILLISECOND AS session_end, count(*) AS beats
  FROM (SELECT *, sum(is_new) OVER (PARTITION BY group_id, member_id ORDER BY ts
                                    ROWS UNBOUNDED PRECEDING) AS sid
        FROM (SELECT *, CASE WHEN epoch_us(ts) - epoch_us(lag(ts) OVER (
                                PARTITION BY group_id, member_id ORDER BY ts)) <= 15000000
                             THEN 0 ELSE 1 END AS is_new
              FROM (SELECT DISTINCT group_id, member_id, ts FROM heartbeats)))
  GROUP BY group_id, member_id, sid),
sess_of AS (SELECT r.*, (SELECT max(s.session_end) FROM sessions s
                        WHERE s.member_id = r.member_id AND s.session_start <= r.requested
                          AND r.requested < s.session_end) AS sess_end
            FROM (SELECT DISTINCT * FROM lock_requests) r),
hz AS (SELECT max(ts) AS hz FROM heartbeats)
SELECT resource, seq, request_id, member_id, sess_end AS session_end FROM sess_of, hz
WHERE removed IS NULL AND member_id IS NOT NULL AND (sess_end IS NULL OR sess_end <= hz.hz)
