WITH sessions AS (
  SELECT group_id, member_id, min(ts) AS session_start,
         max(ts) + INTERVAL 15000 MILLISECOND AS session_end, count(*) AS beats
  FROM (SELECT *, sum(is_new) OVER (PARTITION BY group_id, member_id ORDER BY ts
                                    ROWS UNBOUNDED PRECEDING) AS sid
        FROM (SELECT *, CASE WHEN epoch_us(ts) - epoch_us(lag(ts) OVER (
                                PARTITION BY group_id, member_id ORDER BY ts)) <= 15000000
                             THEN 0 ELSE 1 END AS is_new
              FROM (SELECT DISTINCT group_id, member_id, ts FROM heartbeats)))
  GROUP BY group_id, member_id, sid)
SELECT group_id, member_id, session_start AS at, 'joined' AS change FROM sessions
UNION ALL
SELECT group_id, member_id, session_end AS at, 'left' AS change FROM sessions
