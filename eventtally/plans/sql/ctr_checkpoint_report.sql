-- Checkpoint rows: each product's rows numbered by date (nulls last); at every multiple of 30 the row's
-- date and 100 times the number of rows from it to the end, capped at 30.
WITH numbered AS (
  SELECT product_id, date,
         row_number() OVER (PARTITION BY product_id ORDER BY date NULLS LAST, impression_id) AS rn,
         count(*) OVER (PARTITION BY product_id) AS n
  FROM click_log WHERE product_id IS NOT NULL
)
SELECT product_id, date, CAST(100 * least(30, n - rn + 1) AS BIGINT) AS click_through_rate
FROM numbered WHERE rn % 30 = 0
