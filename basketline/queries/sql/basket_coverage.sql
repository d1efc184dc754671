WITH basket AS $positive_weights,
priced AS (
    SELECT date, category_id, any_value(weight) AS weight, count(*) AS price_count
    FROM $reported_prices JOIN basket USING (category_id) GROUP BY ALL
)
SELECT
    date,
    coalesce(sum(price_count), 0)::BIGINT AS price_count,
    count(category_id) AS priced_categories,
    (SELECT count(*) FROM basket) - count(category_id) AS missing_categories,
    coalesce(sum(weight), 0) / (SELECT sum(weight) FROM basket) AS weight_share
FROM (SELECT unnest(generate_series(DATE '2025-05-17', DATE '2028-05-15', INTERVAL 1 DAY))::DATE AS date)
LEFT JOIN priced USING (date)
GROUP BY date
