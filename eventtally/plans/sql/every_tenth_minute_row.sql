-- Minute rows numbered in key order, kept at numbers 1, 11, 21, ...
WITH parsed AS (
  SELECT strftime(CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN try_cast(replace(time, 'T', ' ') AS TIMESTAMP) END, '%Y%m%d%H%M') AS k, lower(action) AS a FROM activity_log
),
minutes AS (
  SELECT k, count(*) FILTER (WHERE a = 'open') AS o, count(*) FILTER (WHERE a = 'close') AS c
  FROM parsed WHERE k IS NOT NULL AND a IN ('open', 'close') GROUP BY k
),
numbered AS (SELECT row_number() OVER (ORDER BY k) AS row_num, k, o, c FROM minutes)
SELECT row_num, k AS timestamp, o AS actions_count_open, c AS actions_count_close
FROM numbered WHERE row_num % 10 = 1
