-- True click-through rate over blocks of thirty impressions per product.
WITH numbered AS (
  SELECT product_id, date, click,
         row_number() OVER (PARTITION BY product_id ORDER BY date NULLS LAST, impression_id) AS rn
  FROM click_log WHERE product_id IS NOT NULL
)
SELECT product_id, CAST((rn - 1) // 30 AS BIGINT) AS block, max(date) AS date, count(*) AS impressions,
       count(*) FILTER (WHERE click) AS clicks,
       100.0 * count(*) FILTER (WHERE click) / count(*) AS click_through_rate
FROM numbered GROUP BY 1, 2
