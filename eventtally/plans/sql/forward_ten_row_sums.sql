-- Opens and closes over each minute row and the next nine in key order.
WITH parsed AS (
  SELECT strftime(CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN try_cast(replace(time, 'T', ' ') AS TIMESTAMP) END, '%Y%m%d%H%M') AS k, lower(action) AS a FROM activity_log
),
minutes AS (
  SELECT k, count(*) FILTER (WHERE a = 'open') AS o, count(*) FILTER (WHERE a = 'close') AS c
  FROM parsed WHERE k IS NOT NULL AND a IN ('open', 'close') GROUP BY k
)
SELECT k AS timestamp,
       CAST(sum(o) OVER (ORDER BY k ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS BIGINT) AS open_next10,
       CAST(sum(c) OVER (ORDER BY k ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS BIGINT) AS close_next10
FROM minutes
