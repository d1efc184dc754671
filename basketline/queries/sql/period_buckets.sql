SELECT
    date AS time_period_day,
    date_trunc('week', date)::DATE AS time_period_week,
    date_trunc('month', date)::DATE AS time_period_month,
    date_trunc('quarter', date)::DATE AS time_period_quarter,
    date_trunc('year', date)::DATE AS time_period_year,
    count(*) AS price_rows
FROM commodity_prices
GROUP BY ALL
