-- The three highest true-rate blocks after joining every catalog row of the product.
WITH numbered AS (
  SELECT product_id, date, click,
         row_number() OVER (PARTITION BY product_id ORDER BY date NULLS LAST, impression_id) AS rn
  FROM click_log WHERE product_id IS NOT NULL
),
blocks AS (
  SELECT product_id, CAST((rn - 1) // 30 AS BIGINT) AS block,
         100.0 * count(*) FILTER (WHERE click) / count(*) AS click_through_rate
  FROM numbered GROUP BY 1, 2
),
joined AS (
  SELECT b.product_id, b.block, b.click_through_rate, p.category_id
  FROM blocks b JOIN product_catalog p ON p.product_id = b.product_id
)
SELECT row_number() OVER (ORDER BY click_through_rate DESC, product_id, block, category_id NULLS LAST) AS row_num,
       product_id, block, click_through_rate, category_id
FROM joined ORDER BY click_through_rate DESC, product_id, block, category_id NULLS LAST LIMIT 3
