-- Minute counts leaving out users who send at least 5% of all validly timed rows.
WITH parsed AS (SELECT user_id, CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN try_cast(replace(time, 'T', ' ') AS TIMESTAMP) END AS ts, lower(action) AS a FROM activity_log),
per_user AS (SELECT user_id, count(*) AS n FROM parsed WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id),
heavy AS (SELECT user_id FROM per_user WHERE n >= 0.05 * (SELECT count(*) FROM parsed WHERE ts IS NOT NULL)),
kept AS (SELECT * FROM parsed WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM heavy))
SELECT strftime(ts, '%Y%m%d%H%M') AS timestamp,
       count(*) FILTER (WHERE a = 'open') AS actions_count_open,
       count(*) FILTER (WHERE a = 'close') AS actions_count_close
FROM kept WHERE ts IS NOT NULL AND a IN ('open', 'close') GROUP BY 1
