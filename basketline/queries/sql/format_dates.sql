SELECT * REPLACE (strftime(date, '%Y-%m-%d') AS date) FROM $clean_prices
