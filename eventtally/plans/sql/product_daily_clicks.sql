-- Impressions, true clicks and null clicks per product and day.
SELECT product_id, date, count(*) AS impressions, count(*) FILTER (WHERE click) AS clicks,
       count(*) FILTER (WHERE click IS NULL) AS unknown_clicks
FROM click_log WHERE product_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2
