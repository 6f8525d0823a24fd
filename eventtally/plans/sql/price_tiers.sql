-- Every catalog row with its price tier.
SELECT p.product_id, p.price, CASE WHEN p.price >= 0 AND p.price < 5 THEN '0-5' WHEN p.price >= 5 AND p.price < 10 THEN '5-10' WHEN p.price >= 10 AND p.price < 15 THEN '10-15' WHEN p.price >= 15 THEN '>15' ELSE 'UNKOWN_RANGE' END AS price_tier FROM product_catalog p
