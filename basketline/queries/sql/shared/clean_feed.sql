SELECT * EXCLUDE (sent)
FROM $parsed_feed
WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND price > 0 AND date IS NOT NULL
