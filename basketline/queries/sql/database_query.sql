FROM $base_prices WHERE category_id IS NOT NULL
