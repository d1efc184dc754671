SELECT
    granularity, time_period, category_id, price_count, avg_price, base_price,
    100 * avg_price / nullif(base_price, 0) AS price_index
FROM (
    SELECT
        granularity, date_trunc(granularity, date)::DATE AS time_period, category_id,
        count(price) AS price_count, avg(price) AS avg_price
    FROM (SELECT *, unnest(['month', 'day']) AS granularity FROM $filter_date_window)
    GROUP BY ALL
)
JOIN $base_prices USING (category_id)
