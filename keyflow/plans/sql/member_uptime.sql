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
ms AS (SELECT group_id, member_id, epoch_ms(session_start) AS s, epoch_ms(session_end) AS e FROM sessions),
d AS (SELECT *, unnest(range(s // 86400000, (e - 1) // 86400000 + 1)) AS d FROM ms)
SELECT group_id, member_id, DATE '1970-01-01' + CAST(d AS INTEGER) AS day,
       CAST(sum(least(e, (d + 1) * 86400000) - greatest(s, d * 86400000)) AS BIGINT) AS live_ms,
       CAST(sum(CASE WHEN s // 86400000 = d THEN 1 ELSE 0 END) AS BIGINT) AS sessions
FROM d GROUP BY group_id, member_id, d
