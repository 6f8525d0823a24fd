-- Per landing file: rows, distinct events, invalid times, rows more than an hour late, receipt span.
WITH parsed AS (SELECT source_file, event_id, received_at, CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN try_cast(replace(time, 'T', ' ') AS TIMESTAMP) END AS ts FROM activity_log)
SELECT source_file, count(*) AS rows, count(DISTINCT event_id) AS distinct_events,
       count(*) FILTER (WHERE ts IS NULL) AS invalid_time_rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) AS late_rows,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM parsed GROUP BY source_file
