WITH items AS $item_months,
bilateral AS $bilateral_jevons,
bridged AS (
    SELECT
        category_id, onward.to_month AS month, count(*) AS bridge_months,
        100 * geomean(outward.ratio * onward.ratio) AS geks_index
    FROM (SELECT category_id, min(month) AS first_month FROM items GROUP BY ALL)
    JOIN bilateral outward USING (category_id)
    JOIN bilateral onward USING (category_id)
    WHERE outward.from_month = first_month AND onward.from_month = outward.to_month
    GROUP BY ALL
)
SELECT category_id, month, coalesce(bridge_months, 0) AS bridge_months, geks_index
FROM (SELECT DISTINCT category_id, month FROM items) LEFT JOIN bridged USING (category_id, month)
