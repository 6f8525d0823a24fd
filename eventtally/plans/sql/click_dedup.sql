-- One row per distinct impression.
SELECT DISTINCT impression_id, product_id, click, date, logged_at FROM click_log
