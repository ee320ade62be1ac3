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
next AS (SELECT *, session_end + INTERVAL 60 SECOND AS due_at,
                lead(session_start) OVER (PARTITION BY group_id, member_id ORDER BY session_start) AS back_at FROM sessions)
SELECT group_id, member_id,
       (SELECT min(app_name) FROM heartbeats h WHERE h.group_id = n.group_id AND h.member_id = n.member_id
        AND h.ts = n.session_end - INTERVAL 15 SECOND) AS app_name,
       session_end AS down_at, due_at,
       (SELECT count(DISTINCT member_id) FROM sessions s WHERE s.group_id = n.group_id
        AND s.session_start <= n.due_at AND n.due_at < s.session_end) AS live_others, back_at
FROM next n WHERE due_at <= (SELECT max(ts) FROM heartbeats) AND (back_at IS NULL OR back_at > due_at)
