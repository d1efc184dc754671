SELECT category_id, CASE WHEN isfinite(weight) THEN weight END AS weight
FROM categories
WHERE hierarchy = '3'
