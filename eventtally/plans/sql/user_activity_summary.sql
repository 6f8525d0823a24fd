-- Per user with validly timed rows: rows, opens, closes, minutes with an open or close, time span.
WITH parsed AS (SELECT user_id, CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN try_cast(replace(time, 'T', ' ') AS TIMESTAMP) END AS ts, lower(action) AS a FROM activity_log WHERE user_id IS NOT NULL),
valid AS (SELECT * FROM parsed WHERE ts IS NOT NULL)
SELECT user_id, count(*) AS rows,
       count(*) FILTER (WHERE a = 'open') AS opens,
       count(*) FILTER (WHERE a = 'close') AS closes,
       count(DISTINCT date_trunc('minute', ts)) FILTER (WHERE a IN ('open', 'close')) AS active_minutes,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM valid GROUP BY user_id
