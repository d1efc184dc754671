WITH days AS (
    SELECT product_id, date, category_id
    FROM commodity_prices
    WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND date IS NOT NULL
    GROUP BY product_id, date, category_id
    QUALIFY row_number() OVER (PARTITION BY product_id, date ORDER BY count(*) DESC, category_id) = 1
),
starts AS (
    FROM days
    QUALIFY category_id IS DISTINCT FROM lag(category_id) OVER (PARTITION BY product_id ORDER BY date)
)
SELECT
    product_id, (row_number() OVER history)::INT AS version, category_id,
    date AS valid_from, lead(date) OVER history AS valid_to
FROM starts
WINDOW history AS (PARTITION BY product_id ORDER BY date)
