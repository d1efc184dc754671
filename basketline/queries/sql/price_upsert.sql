WITH winners AS (
    SELECT product_id, category_id, name, price, date
    FROM $clean_feed
    QUALIFY row_number() OVER (PARTITION BY product_id, date ORDER BY received_at DESC, line_id DESC) = 1
),
target AS $stored_prices
SELECT *, 'kept' AS action FROM target ANTI JOIN winners USING (product_id, date)
UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN target USING (product_id, date)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN target USING (product_id, date)
