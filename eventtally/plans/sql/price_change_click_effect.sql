-- Each price change with the log rows of the thirty days on either side.
WITH versions AS (SELECT DISTINCT product_id, updated_at, price FROM product_catalog),
steps AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY updated_at) AS old_price FROM versions),
changes AS (SELECT product_id, updated_at AS changed_at, CAST(updated_at AS DATE) AS d, old_price, price AS new_price FROM steps WHERE old_price <> price),
met AS (
  SELECT c.*, l.click, l.date < c.d AS before, l.date > c.d AS after
  FROM changes c LEFT JOIN click_log l ON l.product_id = c.product_id AND l.date BETWEEN c.d - 30 AND c.d + 30
),
sums AS (
  SELECT product_id, changed_at, any_value(old_price) AS old_price, any_value(new_price) AS new_price,
         count(*) FILTER (WHERE before) AS ib, count(*) FILTER (WHERE before AND click) AS cb,
         count(*) FILTER (WHERE after) AS ia, count(*) FILTER (WHERE after AND click) AS ca
  FROM met GROUP BY product_id, changed_at
)
SELECT product_id, changed_at, old_price, new_price, ib AS impressions_before, cb AS clicks_before, 100.0::DOUBLE * cb / nullif(ib, 0) AS rate_before,
       ia AS impressions_after, ca AS clicks_after, 100.0::DOUBLE * ca / nullif(ia, 0) AS rate_after
FROM sums
