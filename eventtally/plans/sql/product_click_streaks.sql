-- Per product, the longest run of successive days with a true click; the earliest of equally long ones.
WITH days AS (SELECT DISTINCT product_id, date FROM click_log WHERE click AND date IS NOT NULL AND product_id IS NOT NULL),
runs AS (SELECT product_id, count(*) AS n, min(date) AS a, max(date) AS b
         FROM (SELECT *, date - CAST(row_number() OVER (PARTITION BY product_id ORDER BY date) AS INTEGER) AS run FROM days) GROUP BY product_id, run),
best AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY n DESC, a) = 1)
SELECT p.product_id, coalesce(n, 0) AS streak_days, a AS first_day, b AS last_day
FROM (SELECT DISTINCT product_id FROM click_log WHERE product_id IS NOT NULL) p LEFT JOIN best USING (product_id)
