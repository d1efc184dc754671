SELECT product_id, date, min(price) AS price
FROM $stored_prices
WHERE product_id IS NOT NULL AND date IS NOT NULL AND price > 0
GROUP BY ALL
