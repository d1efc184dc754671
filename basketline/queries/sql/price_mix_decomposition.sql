WITH used AS (
    SELECT category_id, product_id, price, date_trunc('month', date)::DATE AS month
    FROM commodity_prices
    WHERE category_id IS NOT NULL AND isfinite(price) AND price > 0
        AND date BETWEEN DATE '2025-05-17' AND DATE '2028-05-15'
),
means AS (SELECT category_id, product_id, month, avg(price) AS mean FROM used GROUP BY ALL),
earlier AS (SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM used),
old AS (
    SELECT
        category_id, month,
        count(DISTINCT product_id) FILTER (mean IS NOT NULL) AS matched_products,
        avg(price) AS a, avg(price) FILTER (mean IS NOT NULL) AS b, avg(mean) AS c
    FROM earlier LEFT JOIN means USING (category_id, product_id, month)
    GROUP BY ALL
),
new AS (
    SELECT category_id, month, avg(price) FILTER (stayed) AS d, avg(price) AS e
    FROM used LEFT JOIN (SELECT DISTINCT category_id, product_id, month, true AS stayed FROM earlier)
        USING (category_id, product_id, month)
    GROUP BY ALL
)
SELECT
    category_id, month, matched_products, 100 * e / a AS total_change, 100 * b / a AS exit_effect,
    100 * c / b AS price_effect, 100 * d / c AS mix_effect, 100 * e / d AS entry_effect
FROM old JOIN new USING (category_id, month)
