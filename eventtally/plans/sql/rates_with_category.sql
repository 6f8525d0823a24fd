-- Checkpoint rows joined to every catalog row of their product.
WITH numbered AS (
  SELECT product_id, date,
         row_number() OVER (PARTITION BY product_id ORDER BY date NULLS LAST, impression_id) AS rn,
         count(*) OVER (PARTITION BY product_id) AS n
  FROM click_log WHERE product_id IS NOT NULL
)
SELECT c.product_id, c.date, CAST(100 * least(30, c.n - c.rn + 1) AS BIGINT) AS click_through_rate,
       p.category_id, p.price
FROM numbered c JOIN product_catalog p ON p.product_id = c.product_id
WHERE c.rn % 30 = 0
