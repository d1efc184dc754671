WITH fed AS (SELECT product_id, date, list_sort(list(DISTINCT price)) AS prices FROM $clean_feed GROUP BY ALL),
kept AS (
    SELECT product_id, date, list_sort(list(DISTINCT price)) AS prices
    FROM $stored_prices WHERE product_id IS NOT NULL AND date IS NOT NULL AND price > 0 GROUP BY ALL
)
SELECT
    date_trunc('month', date)::DATE AS month,
    count(*) FILTER (kept.prices IS NULL) AS feed_only,
    count(*) FILTER (fed.prices IS NULL) AS store_only,
    count(*) FILTER (fed.prices = kept.prices) AS same_prices,
    count(*) FILTER (fed.prices <> kept.prices) AS different_prices
FROM fed FULL JOIN kept USING (product_id, date)
GROUP BY ALL
