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
e AS (SELECT *, epoch_ms(requested) AS req_ms,
             CASE WHEN removed IS NULL THEN 9223372036854775807
                     ELSE greatest(epoch_ms(removed), epoch_ms(requested)) END AS rem_end,
             coalesce(epoch_ms(sess_end), 9223372036854775807) AS s_end FROM sess_of),
f AS (SELECT *, least(rem_end, s_end) AS end_ms FROM e),
h AS (SELECT *, greatest(req_ms, coalesce(max(end_ms) OVER (PARTITION BY resource ORDER BY seq
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), req_ms)) AS head_ms FROM f)
SELECT resource, seq, request_id,
       CASE WHEN end_ms < 9223372036854775807 THEN make_timestamp(end_ms * 1000) END AS live_until,
       CASE WHEN head_ms < end_ms THEN make_timestamp(head_ms * 1000) END AS granted,
       head_ms > req_ms AS waited, s_end < rem_end AS expired
FROM h
