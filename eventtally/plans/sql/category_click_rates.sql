-- Impressions, clicks and rate per current category; unknown products share the null category.
WITH current AS (SELECT product_id, category_id, price FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) AS r FROM product_catalog) WHERE r = 1)
SELECT c.category_id, count(*) AS impressions, count(*) FILTER (WHERE k.click) AS clicks,
       100.0 * count(*) FILTER (WHERE k.click) / count(*) AS click_through_rate
FROM click_log k LEFT JOIN current c ON c.product_id = k.product_id
WHERE k.product_id IS NOT NULL GROUP BY 1
