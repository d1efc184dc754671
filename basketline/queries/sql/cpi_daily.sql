WITH observed AS (SELECT 0 AS series, date AS period, * FROM $stored_prices)
SELECT period AS time_period_day, cpi, cpi_index AS cpi_index_day FROM $index_of_observed
