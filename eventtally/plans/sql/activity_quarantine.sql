-- Rows with a null or invalid time.
SELECT event_id, time, action, source_file,
       CASE WHEN time IS NULL THEN 'null_time' ELSE 'bad_time' END AS reason
FROM activity_log WHERE (CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN try_cast(replace(time, 'T', ' ') AS TIMESTAMP) END) IS NULL
