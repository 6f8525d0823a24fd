-- Per event day: valid rows, rows received more than an hour late, largest delay in seconds.
WITH parsed AS (SELECT CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN try_cast(replace(time, 'T', ' ') AS TIMESTAMP) END AS ts, received_at FROM activity_log),
valid AS (SELECT ts, epoch_us(received_at) - epoch_us(ts) AS d FROM parsed WHERE ts IS NOT NULL)
SELECT CAST(ts AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE d > 3600000000) AS late_rows,
       max(d) / 1000000.0 AS max_delay_seconds
FROM valid GROUP BY 1
