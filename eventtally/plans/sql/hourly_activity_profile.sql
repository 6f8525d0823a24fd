-- Opens and closes by hour of day with active days and the average per active day.
WITH parsed AS (SELECT CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN try_cast(replace(time, 'T', ' ') AS TIMESTAMP) END AS ts, lower(action) AS a FROM activity_log),
counted AS (SELECT ts, a FROM parsed WHERE ts IS NOT NULL AND a IN ('open', 'close'))
SELECT CAST(hour(ts) AS INTEGER) AS hour,
       count(*) FILTER (WHERE a = 'open') AS opens,
       count(*) FILTER (WHERE a = 'close') AS closes,
       count(DISTINCT CAST(ts AS DATE)) AS active_days,
       count(*) / count(DISTINCT CAST(ts AS DATE)) AS avg_per_active_day
FROM counted GROUP BY 1
