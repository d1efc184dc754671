SELECT 'base_prices' AS stage, count(*) AS row_count FROM $base_prices
UNION ALL SELECT 'month_prices', count(*) FROM $monthly_category_prices
UNION ALL SELECT 'day_prices', count(*) FROM $daily_category_prices
UNION ALL SELECT 'weights', count(*) FROM $leaf_weights
