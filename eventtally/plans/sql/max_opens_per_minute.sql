-- Largest per-minute open count and the number of minutes holding it.
WITH parsed AS (
  SELECT strftime(CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN try_cast(replace(time, 'T', ' ') AS TIMESTAMP) END, '%Y%m%d%H%M') AS k, lower(action) AS a FROM activity_log
),
minutes AS (
  SELECT k, count(*) FILTER (WHERE a = 'open') AS o FROM parsed
  WHERE k IS NOT NULL AND a IN ('open', 'close') GROUP BY k
)
SELECT (SELECT max(o) FROM minutes) AS max_open,
       CAST((SELECT count(*) FROM minutes WHERE o = (SELECT max(o) FROM minutes)) AS BIGINT) AS minutes
