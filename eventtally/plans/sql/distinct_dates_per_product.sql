-- Rows, distinct dates and date range per product.
SELECT product_id, count(*) AS rows, count(DISTINCT date) AS distinct_dates, min(date) AS first_date, max(date) AS last_date
FROM click_log WHERE product_id IS NOT NULL GROUP BY product_id
