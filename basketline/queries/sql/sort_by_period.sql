FROM $daily_category_prices ORDER BY time_period, category_id NULLS FIRST
