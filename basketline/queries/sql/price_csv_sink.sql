FROM $clean_prices
