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
s AS (SELECT (SELECT min(ts) FROM heartbeats WHERE ts >= (SELECT make_timestamp(CAST(floor(lo + (hi - lo) * CAST(0.5 AS DOUBLE)) AS BIGINT) * 1000) FROM (SELECT min(epoch_ms(ts)) AS lo, max(epoch_ms(ts)) AS hi FROM heartbeats ))) AS at)
SELECT group_id, count(DISTINCT member_id) AS live, list_sort(list(DISTINCT member_id)) AS members
FROM sessions, s WHERE session_start <= s.at AND s.at < session_end GROUP BY group_id
