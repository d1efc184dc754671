WITH counted AS (
    SELECT product_id, category_id, date, price, count(*) AS copies FROM $stored_prices GROUP BY ALL
),
once AS (
    WITH observed AS (SELECT 0 AS series, date_trunc('month', date) AS period, * FROM counted)
    SELECT period AS time_period_month, cpi AS cpi_distinct, cpi_index AS cpi_index_distinct
    FROM $index_of_observed
),
removed AS (
    SELECT date_trunc('month', date)::DATE AS time_period_month, sum(copies - 1)::BIGINT AS removed_rows
    FROM counted WHERE date BETWEEN '2025-05-17' AND '2028-05-15' GROUP BY ALL
)
SELECT * EXCLUDE (cpi)
FROM $cpi_monthly JOIN once USING (time_period_month) JOIN removed USING (time_period_month)
