WITH named AS (
    SELECT
        category_id, product_id, date_trunc('month', date)::DATE AS month, price,
        regexp_extract(
            lower(name), '(?:^|[^0-9.])([0-9]+(?:\.[0-9]+)?) ?(g|kg|ml|l|pc)(?:[^a-z]|\z)', ['n', 'unit']
        ) AS amount,
        try_cast(amount['n'] AS DOUBLE) * if(amount['unit'] IN ('kg', 'l'), 1000, 1) AS size,
        coalesce(isfinite(size) AND size > 0, false) AS is_stated
    FROM commodity_prices
    WHERE category_id IS NOT NULL AND product_id IS NOT NULL AND isfinite(price) AND price > 0
        AND date BETWEEN DATE '2025-05-17' AND DATE '2028-05-15'
),
packs AS (
    SELECT product_id, pack_unit, avg(DISTINCT pack_size) AS pack_size
    FROM products WHERE isfinite(pack_size) AND pack_size > 0 AND pack_unit IS NOT NULL
    GROUP BY ALL
),
sized AS (
    SELECT
        category_id, product_id, month, price / size AS unit_price,
        CASE amount['unit'] WHEN 'kg' THEN 'g' WHEN 'l' THEN 'ml' ELSE amount['unit'] END AS pack_unit
    FROM named WHERE is_stated
    UNION ALL
    SELECT category_id, product_id, month, price / pack_size, pack_unit
    FROM named JOIN packs USING (product_id) WHERE NOT is_stated
)
SELECT category_id, month, pack_unit, count(*) AS item_count, geomean(unit_price) AS unit_price
FROM (SELECT * EXCLUDE (unit_price), avg(unit_price) AS unit_price FROM sized GROUP BY ALL)
GROUP BY ALL
