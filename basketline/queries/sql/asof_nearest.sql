SELECT product_id, fed.date, kept.date AS matched_date, kept.price AS matched_price
FROM (SELECT DISTINCT product_id, date FROM $clean_feed) fed
LEFT JOIN $product_days kept USING (product_id)
QUALIFY row_number() OVER (PARTITION BY product_id, fed.date ORDER BY abs(kept.date - fed.date), kept.date) = 1
