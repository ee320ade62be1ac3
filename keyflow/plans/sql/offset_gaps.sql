SELECT topic, partition, p + 1 AS gap_start, "offset" - 1 AS gap_end,
       "offset" - p - 1 AS missing FROM (
  SELECT *, lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS p
  FROM (SELECT DISTINCT topic, partition, "offset" FROM log_records))
WHERE "offset" - p > 1
