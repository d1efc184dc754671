WITH observed AS (
    SELECT {'shop': shop, 'unit': unit} AS series, date_trunc(unit, date) AS period, *
    FROM (SELECT *, unnest(['day', 'month']) AS unit FROM $clean_feed WHERE shop IS NOT NULL)
),
points AS (SELECT series.shop, series.unit, period, cpi, cpi_index FROM $index_of_observed)
SELECT
    shop,
    d.period AS time_period_day, d.cpi AS cpi_x, d.cpi_index AS cpi_index_day,
    m.period AS time_period_month, m.cpi AS cpi_y, m.cpi_index AS cpi_index_month
FROM points d JOIN points m USING (shop)
WHERE d.unit = 'day' AND m.unit = 'month'
QUALIFY row_number() OVER (PARTITION BY shop, d.period ORDER BY abs(m.period - d.period), m.period) = 1
