FROM $stored_prices WHERE date BETWEEN '2025-05-17' AND '2028-05-15'
