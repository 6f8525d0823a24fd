-- Rows per exact action value and what the open/close filter makes of it.
SELECT action, count(*) AS rows,
       CASE WHEN lower(action) = 'open' THEN 'open' WHEN lower(action) = 'close' THEN 'close' END AS counted_as
FROM activity_log GROUP BY action
