SELECT
    category_id, date + later AS window_end, count(*) AS price_count,
    avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM (SELECT *, unnest(range(7))::INT AS later FROM $clean_feed)
GROUP BY ALL
