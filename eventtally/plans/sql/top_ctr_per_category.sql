-- Three products with the highest true rate per current category, among products with 30+ rows.
WITH current AS (SELECT product_id, category_id, price FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) AS r FROM product_catalog) WHERE r = 1),
per_product AS (
  SELECT product_id, count(*) AS impressions, count(*) FILTER (WHERE click) AS clicks
  FROM click_log WHERE product_id IS NOT NULL GROUP BY 1
),
ranked AS (
  SELECT c.category_id, p.product_id, p.impressions, p.clicks, 100.0 * p.clicks / p.impressions AS click_through_rate,
         row_number() OVER (PARTITION BY c.category_id ORDER BY 100.0 * p.clicks / p.impressions DESC, p.product_id) AS rank
  FROM per_product p JOIN current c ON c.product_id = p.product_id
  WHERE p.impressions >= 30 AND c.category_id IS NOT NULL
)
SELECT category_id, rank, product_id, impressions, clicks, click_through_rate FROM ranked WHERE rank <= 3
