-- Per day: opens, closes, active minutes, busiest minute (earliest on ties) and its actions.
WITH parsed AS (SELECT CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN try_cast(replace(time, 'T', ' ') AS TIMESTAMP) END AS ts, lower(action) AS a FROM activity_log),
counted AS (SELECT ts, a FROM parsed WHERE ts IS NOT NULL AND a IN ('open', 'close')),
minutes AS (
  SELECT CAST(ts AS DATE) AS day, strftime(ts, '%Y%m%d%H%M') AS k, count(*) AS n
  FROM counted GROUP BY 1, 2
),
ranked AS (
  SELECT day, k, n, row_number() OVER (PARTITION BY day ORDER BY n DESC, k ASC) AS r FROM minutes
),
days AS (
  SELECT CAST(ts AS DATE) AS day, count(*) FILTER (WHERE a = 'open') AS opens,
         count(*) FILTER (WHERE a = 'close') AS closes
  FROM counted GROUP BY 1
)
SELECT d.day, d.opens, d.closes,
       (SELECT count(*) FROM minutes m WHERE m.day = d.day) AS active_minutes,
       r.k AS busiest_minute, CAST(r.n AS BIGINT) AS busiest_minute_actions
FROM days d JOIN ranked r ON r.day = d.day AND r.r = 1
