-- Each minute joined to the sixty clock minutes before it.
WITH parsed AS (SELECT date_trunc('minute', CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN try_cast(replace(time, 'T', ' ') AS TIMESTAMP) END) AS m, lower(action) AS a FROM activity_log),
minutes AS (SELECT m, count(*) AS n FROM parsed WHERE m IS NOT NULL AND a IN ('open', 'close') GROUP BY m),
framed AS (SELECT x.m, x.n, coalesce(sum(y.n), 0) AS s FROM minutes x LEFT JOIN minutes y ON y.m >= x.m - INTERVAL 60 MINUTES AND y.m < x.m GROUP BY x.m, x.n)
SELECT strftime(m, '%Y%m%d%H%M') AS timestamp, n AS actions, s / 60.0::DOUBLE AS usual
FROM framed WHERE n >= 10 AND n * 60 >= 5 * s AND m >= (SELECT min(m) FROM minutes) + INTERVAL 60 MINUTES
