WITH r AS (SELECT resource, seq, epoch_ms(requested) AS s,
                  CASE WHEN removed IS NULL THEN 9223372036854775807
                     ELSE greatest(epoch_ms(removed), epoch_ms(requested)) END AS e
           FROM (SELECT DISTINCT * FROM lock_requests)),
lr AS (SELECT * FROM r WHERE e > s),
hz AS (SELECT greatest(max(epoch_ms(requested)), max(epoch_ms(removed))) AS hz FROM lock_requests),
mins AS (SELECT DISTINCT resource, unnest(range(s // 60000 * 60000,
                   least((e - 1) // 60000, hz // 60000) * 60000 + 1, 60000)) AS m FROM lr, hz),
ev AS (SELECT resource, s AS t FROM lr UNION SELECT resource, e FROM lr WHERE e < 9223372036854775807),
cand AS (SELECT resource, m, m AS t FROM mins
         UNION SELECT mins.resource, mins.m, ev.t FROM mins JOIN ev
               ON ev.resource = mins.resource AND ev.t >= mins.m AND ev.t < mins.m + 60000)
SELECT resource, make_timestamp(m * 1000) AS minute, max(d) AS max_depth FROM (
  SELECT cand.*, (SELECT count(*) FROM lr WHERE lr.resource = cand.resource AND lr.s <= cand.t
                    AND cand.t < lr.e) AS d FROM cand)
GROUP BY resource, m HAVING max(d) > 0
