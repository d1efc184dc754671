FROM $stored_prices UNION ALL FROM $clean_prices
