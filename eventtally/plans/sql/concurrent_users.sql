-- Every minute of every session listed, then its users counted.
WITH parsed AS (SELECT user_id, CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN try_cast(replace(time, 'T', ' ') AS TIMESTAMP) END AS ts FROM activity_log WHERE user_id IS NOT NULL),
gaps AS (SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTES, TRUE) AS fresh FROM parsed WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (SELECT *, count(*) FILTER (WHERE fresh) OVER (PARTITION BY user_id ORDER BY ts) AS n FROM gaps),
spans AS (SELECT user_id, date_trunc('minute', min(ts)) AS a, date_trunc('minute', max(ts)) AS b FROM numbered GROUP BY user_id, n),
minutes AS (SELECT user_id, unnest(generate_series(a, b, INTERVAL 1 MINUTE)) AS m FROM spans)
SELECT strftime(m, '%Y%m%d%H%M') AS timestamp, count(DISTINCT user_id) AS users FROM minutes GROUP BY m
