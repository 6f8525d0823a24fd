-- Each product's impressions numbered by date (nulls last), then impression id.
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY date NULLS LAST, impression_id) AS row_num,
       impression_id, date, click
FROM click_log WHERE product_id IS NOT NULL
