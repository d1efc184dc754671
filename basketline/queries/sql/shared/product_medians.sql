SELECT product_id, count(*) AS n, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
FROM $stored_prices
WHERE product_id IS NOT NULL AND price > 0
GROUP BY ALL
