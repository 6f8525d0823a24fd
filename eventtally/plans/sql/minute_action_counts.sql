-- Opens and closes per 24-hour minute key, each counted with its own filter.
WITH parsed AS (
  SELECT strftime(CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN try_cast(replace(time, 'T', ' ') AS TIMESTAMP) END, '%Y%m%d%H%M') AS k, lower(action) AS a FROM activity_log
)
SELECT k AS timestamp,
       count(*) FILTER (WHERE a = 'open') AS actions_count_open,
       count(*) FILTER (WHERE a = 'close') AS actions_count_close
FROM parsed
WHERE k IS NOT NULL AND a IN ('open', 'close')
GROUP BY k
