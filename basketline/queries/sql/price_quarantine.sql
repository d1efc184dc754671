WITH markers AS $missing_markers,
judged AS (
    SELECT
        *,
        coalesce(sent.price IN (FROM markers), true) AS no_price,
        coalesce(sent.change_date IN (FROM markers), true) AS no_date
    FROM $parsed_feed
)
SELECT
    line_id, sent.product_id, sent.category_id, sent.name, sent.price, sent.change_date,
    string_split(nullif(concat_ws(
        ',',
        CASE WHEN judged.product_id IS NULL THEN 'missing_product_id' END,
        CASE WHEN judged.category_id IS NULL THEN 'missing_category_id' END,
        CASE WHEN no_price THEN 'missing_price'
            WHEN judged.price IS NULL THEN 'bad_price'
            WHEN judged.price <= 0 THEN 'non_positive_price' END,
        CASE WHEN no_date THEN 'missing_date' WHEN date IS NULL THEN 'bad_date' END
    ), ''), ',') AS reasons
FROM judged
WHERE reasons IS NOT NULL
