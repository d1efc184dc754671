SELECT
    date_trunc('month', date)::DATE AS month, count(*) AS row_count,
    count(DISTINCT product_id) AS product_count, min(date) AS first_date, max(date) AS last_date,
    sum(price) AS price_sum
FROM $clean_feed
GROUP BY ALL
