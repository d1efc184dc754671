WITH feed AS $clean_feed,
observed AS (
    SELECT series, date_trunc('month', date) AS period, category_id, price, date
    FROM (SELECT DISTINCT date_trunc('month', received_at)::DATE AS series FROM feed)
    JOIN feed ON received_at < series + INTERVAL 1 MONTH
)
SELECT series AS vintage_month, period AS time_period_month, cpi, cpi_index AS cpi_index_month
FROM $index_of_observed
