WITH RECURSIVE means AS (
    SELECT *, if(year(month) = 2025, DATE '2025-05-01', make_date(year(month) - 1, 12, 1)) AS link_month
    FROM $category_months
),
weights AS (
    SELECT category_id, weight_year, sum(weight) AS weight
    FROM basket_weights WHERE isfinite(weight) AND weight > 0 GROUP BY ALL
),
links AS (
    SELECT
        this.month, this.link_month, count(*) AS category_count,
        sum(weight * 100 * this.price / link.price) / sum(weight) AS link_index
    FROM means this
    JOIN means link ON link.category_id = this.category_id AND link.month = this.link_month
    JOIN weights ON weights.category_id = this.category_id AND weight_year = year(this.month)
    GROUP BY ALL
),
chain(month, chained_index) AS (
    SELECT month, link_index FROM links WHERE year(month) = 2025
    UNION ALL
    SELECT links.month, link_index * chained_index / 100
    FROM links JOIN chain ON chain.month = link_month
    WHERE year(links.month) > 2025
)
SELECT month, link_month, coalesce(category_count, 0) AS category_count, link_index, chained_index
FROM (SELECT DISTINCT month, link_month FROM means)
LEFT JOIN links USING (month, link_month)
LEFT JOIN chain USING (month)
