-- Runs of ten minute rows (24-hour keys) whose open sum equals the largest one.
WITH parsed AS (
  SELECT strftime(CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN try_cast(replace(time, 'T', ' ') AS TIMESTAMP) END, '%Y%m%d%H%M') AS k, lower(action) AS a FROM activity_log
),
minutes AS (
  SELECT k, count(*) FILTER (WHERE a = 'open') AS o FROM parsed
  WHERE k IS NOT NULL AND a IN ('open', 'close') GROUP BY k
),
numbered AS (SELECT k, o, row_number() OVER (ORDER BY k) AS rn FROM minutes),
blocks AS (SELECT min(k) AS k, CAST(sum(o) AS BIGINT) AS so FROM numbered GROUP BY (rn - 1) // 10)
SELECT k AS timestamp, so AS actions_count_open FROM blocks WHERE so = (SELECT max(so) FROM blocks)
