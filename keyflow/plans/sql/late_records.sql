SELECT topic, partition, "offset", ts, lateness_ms FROM (
  SELECT *, max(epoch_ms(ts)) OVER (PARTITION BY topic, partition ORDER BY "offset"
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - epoch_ms(ts) AS lateness_ms
  FROM (SELECT DISTINCT topic, partition, "offset", ts FROM log_records))
WHERE lateness_ms > 0
