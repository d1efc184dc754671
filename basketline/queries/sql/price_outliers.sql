SELECT product_id, category_id, date, price, median_price, if(price > median_price, 'high', 'low') AS direction
FROM $stored_prices JOIN $product_medians USING (product_id)
WHERE n >= 5 AND price > 0 AND (price > 4 * median_price OR price < median_price / 4)
