WITH r AS (SELECT DISTINCT * FROM log_records WHERE topic = 'acct-state' AND key IS NOT NULL),
s AS (SELECT r.*, 'active' AS segment, coalesce(contains(value, '_active'), false) AS inside FROM r
      UNION ALL SELECT r.*, 'core_frozen', coalesce(key < 1000 AND contains(value, '_frozen'), false) FROM r
      UNION ALL SELECT r.*, 'blank', coalesce(value = '', false) FROM r),
p AS (SELECT *, coalesce(lag(inside) OVER (PARTITION BY segment, key ORDER BY "offset", partition), false) AS before FROM s)
SELECT segment, key, partition, "offset", ts, CASE WHEN inside THEN 'entered' ELSE 'left' END AS change, value
FROM p WHERE inside <> before
