-- Each product and date joined to the product's rows of the thirty days from it.
WITH rows AS (SELECT product_id, date, click FROM click_log WHERE product_id IS NOT NULL AND date IS NOT NULL),
days AS (SELECT product_id, date, count(*) AS n, count(*) FILTER (WHERE click) AS c FROM rows GROUP BY product_id, date)
SELECT a.product_id, a.date, CAST(sum(b.n) AS BIGINT) AS impressions, CAST(sum(b.c) AS BIGINT) AS clicks, 100.0::DOUBLE * sum(b.c) / sum(b.n) AS click_through_rate
FROM days a JOIN days b ON b.product_id = a.product_id AND b.date BETWEEN a.date AND a.date + 29 GROUP BY a.product_id, a.date
