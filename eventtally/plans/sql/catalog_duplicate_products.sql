-- Products with more than one catalog row.
WITH whole AS (SELECT product_id, count(*) AS d FROM (SELECT DISTINCT * FROM product_catalog) GROUP BY 1)
SELECT c.product_id, count(*) AS catalog_rows, count(DISTINCT c.updated_at) AS versions,
       count(DISTINCT c.price) AS prices, count(*) - min(w.d) AS exact_repeats
FROM product_catalog c JOIN whole w ON w.product_id = c.product_id
GROUP BY c.product_id HAVING count(*) >= 2
