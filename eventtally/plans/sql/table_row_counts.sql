-- Row counts and distinct whole rows of each input table.
SELECT 'activity_log' AS table_name, (SELECT count(*) FROM activity_log) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM activity_log)) AS distinct_rows
UNION ALL SELECT 'click_log', (SELECT count(*) FROM click_log), (SELECT count(*) FROM (SELECT DISTINCT * FROM click_log))
UNION ALL SELECT 'product_catalog', (SELECT count(*) FROM product_catalog),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM product_catalog))
UNION ALL SELECT 'int_arrays', (SELECT count(*) FROM int_arrays), (SELECT count(*) FROM (SELECT DISTINCT * FROM int_arrays))
