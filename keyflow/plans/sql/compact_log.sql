WITH last AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, partition DESC) AS rn
  FROM (SELECT DISTINCT * FROM log_records WHERE topic = 'acct-state' AND key IS NOT NULL)),
h AS (SELECT max(ts) AS h FROM log_records WHERE topic = 'acct-state'),
cfg AS (SELECT max(delete_retention_ms) AS dr FROM topic_config WHERE topic = 'acct-state')
SELECT partition, "offset", key, value, ts FROM last, h, cfg
WHERE rn = 1 AND (value IS NOT NULL OR cfg.dr IS NULL OR epoch_ms(ts) >= epoch_ms(h.h) - cfg.dr)
