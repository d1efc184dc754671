WITH listed AS (
    SELECT category_id, parent_id, CASE WHEN isfinite(weight) THEN weight END AS value
    FROM categories WHERE category_id IS NOT NULL
)
SELECT *, abs(weight - child_weight) <= 0.000001 AS balanced
FROM (
    SELECT
        category_id,
        count(*) AS listings,
        count(*) FILTER (value IS NULL) AS missing_weights,
        count(*) FILTER (value < 0) AS negative_weights,
        sum(value) AS weight,
        (SELECT sum(value) FROM listed child WHERE child.parent_id = own.category_id) AS child_weight
    FROM listed own
    GROUP BY category_id
)
