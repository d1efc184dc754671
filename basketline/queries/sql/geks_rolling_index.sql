WITH items AS $item_months,
bilateral AS $bilateral_jevons,
months AS (
    SELECT category_id, month, lag(month) OVER (PARTITION BY category_id ORDER BY month) AS previous
    FROM (SELECT DISTINCT category_id, month FROM items)
),
moves AS (
    SELECT category_id, month, count(*) AS bridges, geomean(outward.ratio * onward.ratio) AS move
    FROM months JOIN bilateral outward USING (category_id) JOIN bilateral onward USING (category_id)
    WHERE outward.from_month = previous AND onward.from_month = outward.to_month
        AND onward.to_month = month AND datediff('month', outward.to_month, month) BETWEEN 0 AND 12
    GROUP BY ALL
)
SELECT
    category_id,
    month,
    coalesce(bridges, 0) AS bridge_months,
    100 * product(coalesce(move, 1)) OVER (PARTITION BY category_id ORDER BY month) AS geks_index
FROM months LEFT JOIN moves USING (category_id, month)
