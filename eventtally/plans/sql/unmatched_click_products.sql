-- Click-log products without any catalog row.
SELECT product_id, count(*) AS rows, min(date) AS first_date, max(date) AS last_date
FROM click_log k
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_id = k.product_id)
GROUP BY product_id
