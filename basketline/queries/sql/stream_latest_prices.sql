SELECT product_id, coalesce(shop, 'unknown') AS shop, category_id, name, price, date, line_id
FROM $clean_feed
QUALIFY row_number() OVER (
    PARTITION BY product_id, coalesce(shop, 'unknown') ORDER BY date DESC, received_at DESC, line_id DESC
) = 1
