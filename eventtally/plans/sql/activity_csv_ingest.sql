-- Valid opens and closes with their parsed time and minute key.
WITH parsed AS (SELECT event_id, user_id, CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN try_cast(replace(time, 'T', ' ') AS TIMESTAMP) END AS ts, lower(action) AS a FROM activity_log)
SELECT event_id, user_id, ts AS event_time, a AS action, strftime(ts, '%Y%m%d%H%M') AS minute_key
FROM parsed WHERE ts IS NOT NULL AND a IN ('open', 'close')
