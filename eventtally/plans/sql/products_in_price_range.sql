-- Catalog rows priced in [5, 10).
SELECT product_id, category_id, price, updated_at FROM product_catalog WHERE price >= 5 AND price < 10
