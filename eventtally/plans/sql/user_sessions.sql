-- Every row in time order; a gap of more than thirty minutes starts a session.
WITH parsed AS (SELECT user_id, CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN try_cast(replace(time, 'T', ' ') AS TIMESTAMP) END AS ts, lower(action) AS a FROM activity_log WHERE user_id IS NOT NULL),
gaps AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTES, TRUE) AS fresh FROM parsed WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (SELECT *, count(*) FILTER (WHERE fresh) OVER (PARTITION BY user_id ORDER BY ts) AS n FROM gaps)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE a = 'open') AS opens, count(*) FILTER (WHERE a = 'close') AS closes
FROM numbered GROUP BY user_id, n
