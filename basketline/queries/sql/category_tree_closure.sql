WITH RECURSIVE links AS (
    SELECT DISTINCT category_id, parent_id
    FROM categories
    WHERE category_id IS NOT NULL AND parent_id IN (SELECT category_id FROM categories)
),
walks(category_id, ancestor_id, distance) AS (
    SELECT category_id, parent_id, 1 FROM links
    UNION
    SELECT walks.category_id, parent_id, distance + 1
    FROM walks JOIN links ON links.category_id = ancestor_id
    WHERE distance < (SELECT count(*) FROM links)
),
shortest AS (
    SELECT category_id, ancestor_id, min(distance) AS distance
    FROM walks WHERE category_id <> ancestor_id GROUP BY ALL
)
SELECT up.*, down.distance IS NOT NULL AS in_cycle
FROM shortest up
LEFT JOIN shortest down ON down.category_id = up.ancestor_id AND down.ancestor_id = up.category_id
