-- Stays of each account in a state, by the day they ended, their state and the next one.
WITH recs AS (
  SELECT DISTINCT key, ts, "offset", partition,
         CASE WHEN value IS NULL THEN '(deleted)'
              WHEN contains(value, 'state _') THEN regexp_extract(value, 'state _([a-z]*)', 1) END AS state
  FROM log_records WHERE topic = 'acct-state' AND key IS NOT NULL
), changes AS (
  SELECT *, lag(state) OVER (PARTITION BY key ORDER BY ts, "offset", partition) AS old
  FROM recs WHERE state IS NOT NULL
), stays AS (
  SELECT state AS from_state, ts,
         lead(state) OVER (PARTITION BY key ORDER BY ts, "offset", partition) AS to_state,
         lead(ts) OVER (PARTITION BY key ORDER BY ts, "offset", partition) AS ended
  FROM changes WHERE old IS NULL OR old <> state
), lengths AS (
  SELECT CAST(ended AS DATE) AS day, from_state, to_state, epoch_ms(ended) - epoch_ms(ts) AS ms,
         row_number() OVER w AS place, count(*) OVER (PARTITION BY CAST(ended AS DATE), from_state, to_state) AS moves
  FROM stays WHERE ended IS NOT NULL
  WINDOW w AS (PARTITION BY CAST(ended AS DATE), from_state, to_state ORDER BY epoch_ms(ended) - epoch_ms(ts))
)
SELECT day, from_state, to_state, moves, ms AS median_ms FROM lengths WHERE place = (moves + 1) // 2
