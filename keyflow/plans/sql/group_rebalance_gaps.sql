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
ordered AS (SELECT *, max(session_end) OVER (PARTITION BY group_id ORDER BY session_start, session_end
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS upto FROM sessions),
numbered AS (SELECT *, count(*) FILTER (upto IS NULL OR session_start > upto)
                           OVER (PARTITION BY group_id ORDER BY session_start, session_end ROWS UNBOUNDED PRECEDING) AS n
             FROM ordered),
stretches AS (SELECT group_id, min(session_start) AS s, max(session_end) AS e FROM numbered
              WHERE group_id IN (SELECT group_id FROM member_commits) GROUP BY group_id, n),
points AS (SELECT group_id, s, s AS t FROM stretches UNION SELECT group_id, s, e FROM stretches
           UNION SELECT x.group_id, s, committed_at FROM stretches x JOIN member_commits c
                 ON c.group_id = x.group_id AND c.committed_at BETWEEN s AND e),
pieces AS (SELECT group_id, t AS gap_start, lead(t) OVER (PARTITION BY group_id, s ORDER BY t) AS gap_end FROM points)
SELECT group_id, gap_start, gap_end, epoch_ms(gap_end) - epoch_ms(gap_start) AS gap_ms,
       (SELECT count(*) FROM sessions x WHERE x.group_id = p.group_id AND session_start >= gap_start AND session_start < gap_end) AS joined,
       (SELECT count(*) FROM sessions x WHERE x.group_id = p.group_id AND session_end > gap_start AND session_end <= gap_end) AS expired
FROM pieces p WHERE epoch_ms(gap_end) - epoch_ms(gap_start) > 15000
