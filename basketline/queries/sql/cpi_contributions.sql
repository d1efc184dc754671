WITH weighted AS $join_weights,
grid AS (
    SELECT time_period, total_weight, unnest((SELECT list(DISTINCT category_id) FROM weighted)) AS category_id
    FROM $weighted_index
    WHERE cpi IS NOT NULL
),
shares AS (
    SELECT
        time_period AS time_period_month,
        category_id,
        coalesce(weight / total_weight, 0) AS weight_share,
        coalesce(weight / total_weight * price_index, 0) AS points
    FROM grid LEFT JOIN weighted USING (time_period, category_id)
)
SELECT this.*, round(this.points - earlier.points, 6) AS points_change
FROM shares this
LEFT JOIN shares earlier ON earlier.category_id = this.category_id
    AND earlier.time_period_month = this.time_period_month - INTERVAL 1 MONTH
