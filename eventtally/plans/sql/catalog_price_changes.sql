-- Every later version of a product, compared with the version before it.
WITH versions AS (SELECT DISTINCT product_id, updated_at, price FROM product_catalog),
pairs AS (SELECT product_id, updated_at, lag(price) OVER w AS old, price AS new, row_number() OVER w AS version
          FROM versions WINDOW w AS (PARTITION BY product_id ORDER BY updated_at))
SELECT product_id, updated_at AS changed_at, old AS old_price, new AS new_price,
       CASE WHEN old >= 0 AND old < 5 THEN '0-5' WHEN old >= 5 AND old < 10 THEN '5-10' WHEN old >= 10 AND old < 15 THEN '10-15' WHEN old >= 15 THEN '>15' ELSE 'UNKOWN_RANGE' END AS old_tier,
       CASE WHEN new >= 0 AND new < 5 THEN '0-5' WHEN new >= 5 AND new < 10 THEN '5-10' WHEN new >= 10 AND new < 15 THEN '10-15' WHEN new >= 15 THEN '>15' ELSE 'UNKOWN_RANGE' END AS new_tier
FROM pairs WHERE version > 1
