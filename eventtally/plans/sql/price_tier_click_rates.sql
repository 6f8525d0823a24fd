-- Impressions, clicks and rate per price tier of the current catalog price.
WITH p AS (SELECT product_id, category_id, price FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) AS r FROM product_catalog) WHERE r = 1)
SELECT CASE WHEN p.price >= 0 AND p.price < 5 THEN '0-5' WHEN p.price >= 5 AND p.price < 10 THEN '5-10' WHEN p.price >= 10 AND p.price < 15 THEN '10-15' WHEN p.price >= 15 THEN '>15' ELSE 'UNKOWN_RANGE' END AS price_tier, count(*) AS impressions, count(*) FILTER (WHERE k.click) AS clicks,
       100.0 * count(*) FILTER (WHERE k.click) / count(*) AS click_through_rate
FROM click_log k JOIN p ON p.product_id = k.product_id GROUP BY 1
