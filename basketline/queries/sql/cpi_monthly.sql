WITH observed AS (SELECT 0 AS series, date_trunc('month', date) AS period, * FROM $stored_prices)
SELECT period AS time_period_month, cpi, cpi_index AS cpi_index_month FROM $index_of_observed
