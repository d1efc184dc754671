SELECT date AS time_period, category_id, avg(price) AS avg_price FROM $filter_date_window GROUP BY ALL
