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
i AS (SELECT group_id, session_start AS at FROM sessions UNION SELECT group_id, session_end FROM sessions)
SELECT i.group_id, i.at,
  coalesce(list_sort(list(DISTINCT s.member_id) FILTER (WHERE s.session_start = i.at)), []) AS joined_ids,
  coalesce(list_sort(list(DISTINCT s.member_id) FILTER (WHERE s.session_end = i.at)), []) AS left_ids,
  coalesce(list_sort(list(DISTINCT s.member_id) FILTER (WHERE i.at < s.session_end)), []) AS members
FROM i JOIN sessions s ON s.group_id = i.group_id AND s.session_start <= i.at AND i.at <= s.session_end
GROUP BY i.group_id, i.at
