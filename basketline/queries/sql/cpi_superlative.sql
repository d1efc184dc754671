WITH means AS $category_months,
weights AS (
    SELECT category_id, weight_year, sum(weight) AS weight
    FROM basket_weights WHERE isfinite(weight) AND weight > 0 GROUP BY ALL
),
shares AS (
    SELECT
        this.month,
        this.price / earlier.price AS ratio,
        former.weight / sum(former.weight) OVER (PARTITION BY this.month) AS old_share,
        latter.weight / sum(latter.weight) OVER (PARTITION BY this.month) AS new_share
    FROM means this
    JOIN means earlier USING (category_id)
    JOIN weights former USING (category_id)
    JOIN weights latter USING (category_id)
    WHERE earlier.month = this.month - INTERVAL 12 MONTH
        AND former.weight_year = year(earlier.month) AND latter.weight_year = year(this.month)
)
SELECT
    month,
    count(*) AS category_count,
    100 * sum(old_share * ratio) AS laspeyres,
    100 / sum(new_share / ratio) AS paasche,
    sqrt(laspeyres * paasche) AS fisher,
    100 * product(pow(ratio, (old_share + new_share) / 2)) AS tornqvist
FROM shares
GROUP BY month
