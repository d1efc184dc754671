SELECT
    granularity,
    count(category_id) AS joined_rows,
    count(category_id) FILTER (base_price IS NULL) AS invalid_base_rows
FROM (SELECT unnest(['month', 'day']) AS granularity)
LEFT JOIN (FROM $price_relatives JOIN $leaf_weights USING (category_id)) USING (granularity)
GROUP BY ALL
