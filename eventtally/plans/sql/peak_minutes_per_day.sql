-- Minutes tied for their day's most opens.
WITH parsed AS (SELECT CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN try_cast(replace(time, 'T', ' ') AS TIMESTAMP) END AS ts, lower(action) AS a FROM activity_log),
minutes AS (
  SELECT CAST(min(ts) AS DATE) AS day, strftime(ts, '%Y%m%d%H%M') AS k, count(*) FILTER (WHERE a = 'open') AS o
  FROM parsed WHERE ts IS NOT NULL AND a IN ('open', 'close') GROUP BY 2
)
SELECT day, k AS timestamp, o AS actions_count_open FROM minutes m
WHERE o = (SELECT max(o) FROM minutes x WHERE x.day = m.day)
