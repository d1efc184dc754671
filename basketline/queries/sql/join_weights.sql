SELECT time_period, category_id, price_index, coalesce(sum(weight), 0) AS weight, count(*) AS listings
FROM $join_base_prices JOIN $leaf_weights USING (category_id)
GROUP BY ALL
