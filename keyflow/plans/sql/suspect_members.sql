-- Members that stayed silent for longer than the mean of their gaps plus four standard deviations.
WITH beats AS (
  SELECT *, lag(ts) OVER m AS prev, lead(ts) OVER m AS next
  FROM (SELECT DISTINCT group_id, member_id, ts FROM heartbeats)
  WINDOW m AS (PARTITION BY group_id, member_id ORDER BY ts)
), gaps AS (
  SELECT *, CASE WHEN epoch_us(ts) - epoch_us(prev) <= 15000000 THEN epoch_ms(ts) - epoch_ms(prev) END AS gap FROM beats
), sessions AS (
  SELECT *, count(*) FILTER (WHERE gap IS NULL) OVER (PARTITION BY group_id, member_id ORDER BY ts) AS session FROM gaps
), sums AS (
  SELECT *, count(gap) OVER s AS n, coalesce(sum(gap) OVER s, 0) AS total, coalesce(sum(gap * gap) OVER s, 0) AS squares
  FROM sessions WINDOW s AS (PARTITION BY group_id, member_id, session ORDER BY ts)
), limits AS (
  SELECT *, CAST(floor((total + 4 * sqrt(CAST(n * squares - total * total AS DOUBLE))) / n) AS BIGINT) AS silence
  FROM sums WHERE n >= 10
), horizon AS (SELECT max(ts) AS h FROM heartbeats)
SELECT group_id, member_id, ts AS last_beat, ts + to_milliseconds(silence) AS suspected_at,
       CASE WHEN next IS NOT NULL THEN next <= ts + INTERVAL 15 SECOND
            WHEN ts + INTERVAL 15 SECOND <= h THEN false END AS false_alarm
FROM limits, horizon WHERE silence < 15000 AND coalesce(next, h) > ts + to_milliseconds(silence)
