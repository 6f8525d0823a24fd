-- All products of both tables, with the latest catalog row and the log rows of each.
WITH ids AS (SELECT product_id FROM product_catalog UNION SELECT product_id FROM click_log),
latest AS (SELECT * FROM product_catalog QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) = 1),
shown AS (SELECT product_id, count(*) AS n, count(*) FILTER (WHERE click) AS c FROM click_log GROUP BY product_id)
SELECT product_id, l.updated_at IS NOT NULL AS in_catalog, category_id, price, product_name,
       CASE WHEN l.updated_at IS NULL THEN NULL WHEN price >= 15 THEN '>15' WHEN price >= 10 THEN '10-15' WHEN price >= 5 THEN '5-10'
            WHEN price >= 0 THEN '0-5' ELSE 'UNKOWN_RANGE' END AS price_tier,
       coalesce(n, 0) AS impressions, coalesce(c, 0) AS clicks, 100.0::DOUBLE * c / n AS click_through_rate
FROM ids LEFT JOIN latest l USING (product_id) LEFT JOIN shown USING (product_id) WHERE product_id IS NOT NULL
