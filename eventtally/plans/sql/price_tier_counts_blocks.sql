-- Block rows per price tier of every joined catalog row.
WITH numbered AS (
  SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY date NULLS LAST, impression_id) AS rn
  FROM click_log WHERE product_id IS NOT NULL
),
blocks AS (SELECT DISTINCT product_id, (rn - 1) // 30 AS block FROM numbered)
SELECT CASE WHEN p.price >= 0 AND p.price < 5 THEN '0-5' WHEN p.price >= 5 AND p.price < 10 THEN '5-10' WHEN p.price >= 10 AND p.price < 15 THEN '10-15' WHEN p.price >= 15 THEN '>15' ELSE 'UNKOWN_RANGE' END AS price, count(*) AS cnts
FROM blocks b JOIN product_catalog p ON p.product_id = b.product_id GROUP BY 1
