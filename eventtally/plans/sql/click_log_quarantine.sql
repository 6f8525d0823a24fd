-- Click rows with a null product, date or click and the first reason that applies.
SELECT impression_id, product_id, click, date,
       CASE WHEN product_id IS NULL THEN 'null_product' WHEN date IS NULL THEN 'null_date' ELSE 'null_click' END AS reason
FROM click_log WHERE product_id IS NULL OR date IS NULL OR click IS NULL
