-- The three highest checkpoint rows after joining every catalog row of the product.
WITH numbered AS (
  SELECT product_id,
         row_number() OVER (PARTITION BY product_id ORDER BY date NULLS LAST, impression_id) AS rn,
         count(*) OVER (PARTITION BY product_id) AS n
  FROM click_log WHERE product_id IS NOT NULL
),
joined AS (
  SELECT c.product_id, CAST(100 * least(30, c.n - c.rn + 1) AS BIGINT) AS click_through_rate, p.category_id
  FROM numbered c JOIN product_catalog p ON p.product_id = c.product_id WHERE c.rn % 30 = 0
)
SELECT row_number() OVER (ORDER BY click_through_rate DESC, product_id, category_id NULLS LAST) AS row_num,
       product_id, click_through_rate, category_id
FROM joined
ORDER BY click_through_rate DESC, product_id, category_id NULLS LAST LIMIT 3
