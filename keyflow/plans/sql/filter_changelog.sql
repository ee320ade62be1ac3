SELECT key, partition, "offset", ts, CASE WHEN ok THEN value END AS value FROM (
  SELECT *, lag(ok, 1, false) OVER (PARTITION BY key ORDER BY "offset", partition) AS prev_ok
  FROM (SELECT *, coalesce(contains(value, 'state _'), false) AS ok FROM (SELECT DISTINCT * FROM log_records WHERE topic = 'acct-state' AND key IS NOT NULL)))
WHERE ok OR prev_ok
