WITH relatives AS (
    SELECT 0 AS series, *
    FROM (
        SELECT date_trunc('month', date)::DATE AS period, category_id, median(price) AS avg_price
        FROM $filter_date_window GROUP BY ALL
    )
    JOIN (
        SELECT category_id, median(price) AS base_price
        FROM $stored_prices WHERE date BETWEEN '2025-05-17' AND '2026-05-17' GROUP BY ALL
    ) USING (category_id)
)
SELECT period AS time_period_month, cpi, cpi_index AS cpi_index_month FROM $index_of_relatives
