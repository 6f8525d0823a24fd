-- Counts received before and up to each arrival day, from the rows themselves.
WITH parsed AS (SELECT date_trunc('minute', CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN try_cast(replace(time, 'T', ' ') AS TIMESTAMP) END) AS m, lower(action) AS a, CAST(received_at AS DATE) AS d FROM activity_log),
counted AS (SELECT * FROM parsed WHERE m IS NOT NULL AND a IN ('open', 'close')),
changed AS (SELECT DISTINCT m, d FROM counted WHERE CAST(m AS DATE) < d)
SELECT c.d AS arrival_day, strftime(c.m, '%Y%m%d%H%M') AS timestamp,
       count(*) FILTER (WHERE a = 'open' AND r.d < c.d) AS old_open, count(*) FILTER (WHERE a = 'close' AND r.d < c.d) AS old_close,
       count(*) FILTER (WHERE a = 'open') AS new_open, count(*) FILTER (WHERE a = 'close') AS new_close
FROM changed c JOIN counted r ON r.m = c.m AND r.d <= c.d GROUP BY c.d, c.m
