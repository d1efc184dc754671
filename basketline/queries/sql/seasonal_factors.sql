WITH means AS $category_months,
trends AS (
    SELECT
        this.category_id,
        this.month,
        any_value(this.price) AS avg_price,
        CASE WHEN count(*) = 13
            THEN sum(near.price * if(abs(datediff('month', this.month, near.month)) = 6, 0.5, 1)) / 12
        END AS trend
    FROM means this
    JOIN means near ON near.category_id = this.category_id
        AND abs(datediff('month', this.month, near.month)) <= 6
    GROUP BY ALL
),
raw AS (
    SELECT category_id, month(month) AS season, avg(avg_price / trend) AS factor FROM trends GROUP BY ALL
),
factors AS (
    SELECT category_id, season, factor / avg(factor) OVER (PARTITION BY category_id) AS seasonal_factor
    FROM raw
    QUALIFY count(factor) OVER (PARTITION BY category_id) = 12
)
SELECT trends.*, seasonal_factor, avg_price / seasonal_factor AS adjusted_price
FROM trends
LEFT JOIN factors ON factors.category_id = trends.category_id AND season = month(month)
