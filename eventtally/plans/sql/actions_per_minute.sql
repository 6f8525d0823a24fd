-- Ten-minute period totals with (opens + closes) / 10.
WITH parsed AS (SELECT CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN try_cast(replace(time, 'T', ' ') AS TIMESTAMP) END AS ts, lower(action) AS a FROM activity_log),
totals AS (
  SELECT strftime(time_bucket(INTERVAL 10 MINUTE, ts), '%Y%m%d%H%M') AS timestamp,
         count(*) FILTER (WHERE a = 'open') AS actions_count_open,
         count(*) FILTER (WHERE a = 'close') AS actions_count_close
  FROM parsed WHERE ts IS NOT NULL AND a IN ('open', 'close') GROUP BY 1
)
SELECT timestamp, actions_count_open, actions_count_close,
       (actions_count_open + actions_count_close) / 10.0 AS average
FROM totals
