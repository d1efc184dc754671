SELECT product_id, category_id, name, CASE WHEN isfinite(price) THEN price END AS price, date
FROM commodity_prices
