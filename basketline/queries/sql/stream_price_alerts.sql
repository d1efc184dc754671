SELECT DISTINCT
    line_id, product_id, date, price, median_price AS usual_price,
    if(price > median_price, 'high', 'low') AS direction
FROM $clean_feed JOIN $product_medians USING (product_id)
WHERE price > 2 * median_price OR price < median_price / 2
