WITH latest AS (
    SELECT
        product_id, category_id, date AS last_date,
        min(date) OVER (PARTITION BY product_id) AS first_date,
        trim(regexp_replace(
            translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' +', ' ', 'g'
        ), ' ') AS plain
    FROM commodity_prices
    WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND name IS NOT NULL
        AND isfinite(price) AND price > 0 AND date BETWEEN DATE '2025-05-17' AND DATE '2028-05-15'
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY date DESC, category_id, name) = 1
),
listed AS (
    SELECT *, list_distinct([substring(plain, i, 2) FOR i IN range(1, length(plain))]) AS pairs
    FROM latest
),
leavers AS (FROM listed WHERE last_date <= DATE '2028-05-15' - 90),
compared AS (
    SELECT
        leavers.product_id, listed.product_id AS replacement_id,
        len(list_intersect(leavers.pairs, listed.pairs))
            / greatest(len(list_distinct(leavers.pairs || listed.pairs)), 1) AS similarity
    FROM leavers JOIN listed USING (category_id)
    WHERE leavers.last_date + 30 BETWEEN listed.first_date AND listed.last_date
)
SELECT product_id, category_id, last_date, replacement_id, similarity
FROM leavers LEFT JOIN (FROM compared WHERE similarity >= 0.4) USING (product_id)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, replacement_id) = 1
