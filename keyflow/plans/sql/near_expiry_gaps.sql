SELECT group_id, member_id, p AS gap_start, epoch_ms(ts) - epoch_ms(p) AS gap_ms FROM (
  SELECT *, lag(ts) OVER (PARTITION BY group_id, member_id ORDER BY ts) AS p
  FROM (SELECT DISTINCT group_id, member_id, ts FROM heartbeats))
WHERE p IS NOT NULL AND (epoch_ms(ts) - epoch_ms(p)) * 100 > 66 * 15000
  AND epoch_ms(ts) - epoch_ms(p) <= 15000
