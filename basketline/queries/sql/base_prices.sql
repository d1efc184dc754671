SELECT category_id, avg(price) AS base_price
FROM $stored_prices
WHERE date BETWEEN '2025-05-17' AND '2026-05-17'
GROUP BY ALL
