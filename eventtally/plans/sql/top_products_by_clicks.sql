-- The ten products with the most true clicks.
WITH per_product AS (
  SELECT product_id, count(*) FILTER (WHERE click) AS clicks, count(*) AS impressions
  FROM click_log WHERE product_id IS NOT NULL GROUP BY 1
)
SELECT row_number() OVER (ORDER BY clicks DESC, product_id) AS rank, product_id, clicks, impressions
FROM per_product ORDER BY clicks DESC, product_id LIMIT 10
