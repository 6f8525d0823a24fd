-- Rows and true clicks in each impression's forward frame of thirty rows within its product.
WITH numbered AS (
  SELECT product_id, click,
         row_number() OVER (PARTITION BY product_id ORDER BY date NULLS LAST, impression_id) AS rn
  FROM click_log WHERE product_id IS NOT NULL
)
SELECT product_id, rn AS row_num,
       count(*) OVER w AS window_rows,
       CAST(sum(CASE WHEN click THEN 1 ELSE 0 END) OVER w AS BIGINT) AS window_clicks
FROM numbered
WINDOW w AS (PARTITION BY product_id ORDER BY rn ROWS BETWEEN CURRENT ROW AND 29 FOLLOWING)
