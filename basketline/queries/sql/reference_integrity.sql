SELECT *
FROM (
    SELECT
        product_id,
        category_id,
        CASE
            WHEN EXISTS (FROM products p WHERE p.product_id = priced.product_id AND p.category_id = priced.category_id)
                THEN 'ok'
            WHEN product_id IN (SELECT product_id FROM products) THEN 'other_category'
            ELSE 'unknown'
        END AS product_status,
        CASE
            WHEN category_id IN (SELECT category_id FROM categories WHERE hierarchy = '3') THEN 'ok'
            WHEN category_id IN (SELECT category_id FROM categories) THEN 'other_level'
            ELSE 'unknown'
        END AS category_status,
        count(*) AS price_rows
    FROM commodity_prices priced
    WHERE product_id IS NOT NULL AND category_id IS NOT NULL
    GROUP BY product_id, category_id
)
WHERE product_status <> 'ok' OR category_status <> 'ok'
