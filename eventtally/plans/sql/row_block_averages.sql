-- Runs of ten minute rows with (opens + closes) / 10, the average report of the activity jobs.
WITH parsed AS (
  SELECT strftime(CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN try_cast(replace(time, 'T', ' ') AS TIMESTAMP) END, '%Y%m%d%H%M') AS k, lower(action) AS a FROM activity_log
),
minutes AS (
  SELECT k, count(*) FILTER (WHERE a = 'open') AS o, count(*) FILTER (WHERE a = 'close') AS c
  FROM parsed WHERE k IS NOT NULL AND a IN ('open', 'close') GROUP BY k
),
numbered AS (SELECT k, o, c, row_number() OVER (ORDER BY k) AS rn FROM minutes),
blocks AS (
  SELECT min(k) AS timestamp, CAST(sum(o) AS BIGINT) AS actions_count_open, CAST(sum(c) AS BIGINT) AS actions_count_close
  FROM numbered GROUP BY (rn - 1) // 10
)
SELECT timestamp, actions_count_open, actions_count_close,
       (actions_count_open + actions_count_close) / 10.0 AS average
FROM blocks
