WITH means AS (
    SELECT product_id, shop, date_trunc('month', date)::DATE AS month, avg(price) AS price
    FROM $clean_feed
    WHERE date BETWEEN '2025-05-17' AND '2028-05-15'
    GROUP BY ALL
),
ratios AS (
    SELECT own.shop, month, product_id, geomean(own.price / rival.price) AS ratio
    FROM means own JOIN means rival USING (product_id, month)
    WHERE own.shop <> rival.shop
    GROUP BY ALL
)
SELECT shop, month, count(*) AS compared_products, 100 * geomean(ratio) AS price_level
FROM ratios
GROUP BY ALL
