SELECT category_id, sum(weight) AS weight
FROM $leaf_weights
WHERE category_id IS NOT NULL AND weight > 0
GROUP BY ALL
