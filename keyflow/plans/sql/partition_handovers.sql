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
commits AS (SELECT DISTINCT * FROM member_commits),
offsets AS (SELECT DISTINCT topic, partition, "offset" AS o FROM log_records),
pairs AS (SELECT *, lag(member_id) OVER w AS from_member, lag(committed_at) OVER w AS released_at, lag(next_offset) OVER w AS old_offset
          FROM commits WINDOW w AS (PARTITION BY group_id, topic, partition ORDER BY committed_at, next_offset, member_id)),
moved AS (SELECT * FROM pairs WHERE from_member <> member_id)
SELECT group_id, topic, partition, committed_at AS taken_at, next_offset, member_id AS to_member, from_member, released_at,
       epoch_ms(committed_at) - epoch_ms(released_at) AS pause_ms,
       NOT EXISTS (SELECT 1 FROM sessions s WHERE s.group_id = m.group_id AND s.member_id = m.from_member
                   AND session_start <= released_at AND session_end > committed_at) AS died,
       (SELECT count(*) FROM offsets o WHERE o.topic = m.topic AND o.partition = m.partition
        AND o >= m.next_offset AND o < m.old_offset) AS reread
FROM moved m
