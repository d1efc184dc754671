WITH means AS $category_months,
ratios AS (
    SELECT this.month, this.category_id, 100 * this.price / earlier.price AS ratio, weight
    FROM means this
    JOIN $positive_weights USING (category_id)
    JOIN means earlier ON earlier.category_id = this.category_id
        AND earlier.month = this.month - INTERVAL 12 MONTH
),
laid_out AS (
    SELECT
        month,
        ratio,
        weight / sum(weight) OVER (PARTITION BY month) AS share,
        sum(weight) OVER (PARTITION BY month ORDER BY ratio, category_id)
            / sum(weight) OVER (PARTITION BY month) AS through
    FROM ratios
)
SELECT
    month,
    count(*) AS category_count,
    min(ratio) FILTER (round(through, 12) >= 0.5) AS weighted_median,
    sum(ratio * greatest(0, least(through, 0.9) - greatest(through - share, 0.1))) / 0.8 AS trimmed_mean,
    coalesce(sum(share) FILTER (ratio > 100.000001), 0) AS rising_share
FROM laid_out
GROUP BY ALL
