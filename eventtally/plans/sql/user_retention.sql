-- Each user's active days joined to the user's first one.
WITH days AS (SELECT DISTINCT user_id, CAST(CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN try_cast(replace(time, 'T', ' ') AS TIMESTAMP) END AS DATE) AS d FROM activity_log WHERE user_id IS NOT NULL),
firsts AS (SELECT user_id, min(d) AS f FROM days WHERE d IS NOT NULL GROUP BY user_id),
cohorts AS (SELECT f, count(*) AS n FROM firsts GROUP BY f)
SELECT f AS first_day, CAST(d - f AS BIGINT) AS days_after, count(*) AS users, any_value(n) AS cohort_users, 100.0::DOUBLE * count(*) / any_value(n) AS retention
FROM days JOIN firsts USING (user_id) JOIN cohorts USING (f) WHERE d IS NOT NULL GROUP BY f, d - f
