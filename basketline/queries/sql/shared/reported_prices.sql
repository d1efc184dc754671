-- The positive prices of the report window.
SELECT *, date_trunc('month', date)::DATE AS month
FROM $stored_prices
WHERE price > 0 AND date BETWEEN '2025-05-17' AND '2028-05-15'
