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
g AS (SELECT group_id, epoch_ms(min(session_start)) // 60000 AS lo,
             epoch_ms(max(session_end)) // 60000 AS hi FROM sessions GROUP BY group_id),
m AS (SELECT group_id, unnest(range(lo, hi + 1)) * 60000 AS m FROM g)
SELECT m.group_id, make_timestamp(m.m * 1000) AS minute,
       (SELECT count(DISTINCT member_id) FROM sessions s WHERE s.group_id = m.group_id
          AND epoch_ms(s.session_start) <= m.m AND m.m < epoch_ms(s.session_end)) AS live
FROM m
