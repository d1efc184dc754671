WITH observed AS (
    SELECT *, date_trunc(series, date) AS period
    FROM (SELECT *, unnest(['week', 'quarter', 'year']) AS series FROM $stored_prices)
)
SELECT series AS granularity, period AS time_period, cpi, cpi_index FROM $index_of_observed
