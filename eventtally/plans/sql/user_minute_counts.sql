-- Opens and closes per user and 24-hour minute key, for rows naming a user.
WITH parsed AS (SELECT user_id, strftime(CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN try_cast(replace(time, 'T', ' ') AS TIMESTAMP) END, '%Y%m%d%H%M') AS k, lower(action) AS a FROM activity_log)
SELECT user_id, k AS timestamp,
       count(*) FILTER (WHERE a = 'open') AS actions_count_open,
       count(*) FILTER (WHERE a = 'close') AS actions_count_close
FROM parsed WHERE user_id IS NOT NULL AND k IS NOT NULL AND a IN ('open', 'close')
GROUP BY user_id, k
