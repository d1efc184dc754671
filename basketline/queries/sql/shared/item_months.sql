SELECT category_id, product_id, month, avg(price) AS price
FROM $reported_prices
WHERE category_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
