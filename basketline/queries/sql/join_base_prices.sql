SELECT * EXCLUDE (granularity) FROM $price_relatives WHERE granularity = 'month'
