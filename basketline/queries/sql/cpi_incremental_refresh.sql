WITH refreshed AS (
    WITH observed AS (SELECT 0 AS series, date_trunc('month', date) AS period, * FROM $union_batches)
    FROM $index_of_observed
)
SELECT
    period AS time_period_month, published.cpi AS cpi_before, cpi_index_month AS cpi_index_before,
    refreshed.cpi AS cpi_after, cpi_index AS cpi_index_after
FROM refreshed LEFT JOIN $cpi_monthly published ON published.time_period_month = period
