WITH links AS (FROM $matched_product_links JOIN $positive_weights USING (category_id)),
calendar AS (SELECT (DATE '2025-05-01' + to_months(range::INT))::DATE AS month FROM range(37))
SELECT
    month,
    (
        SELECT sum(level * weight) / sum(weight)
        FROM (
            SELECT category_id, weight, 100 * product(if(links.month <= calendar.month, jevons / 100, 1)) AS level
            FROM links GROUP BY category_id, weight
        )
    ) AS chained_index,
    (SELECT count(*) FROM links WHERE links.month = calendar.month) AS linked_categories,
    (SELECT coalesce(sum(matched_items), 0)::BIGINT FROM links WHERE links.month = calendar.month) AS matched_items
FROM calendar
