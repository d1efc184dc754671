WITH bases AS (
    SELECT series, category_id, avg(price) AS base_price
    FROM (SELECT (DATE '2025-05-17' + to_months(range::INT))::DATE AS series FROM range(24))
    JOIN $stored_prices ON date BETWEEN series AND series + INTERVAL 1 YEAR
    GROUP BY ALL
),
relatives AS (
    SELECT *, time_period AS period FROM $monthly_category_prices JOIN bases USING (category_id)
)
SELECT
    series AS base_start, (series + INTERVAL 1 YEAR)::DATE AS base_end,
    period AS time_period_month, cpi, cpi_index AS cpi_index_month
FROM $index_of_relatives
