SELECT
    product_id, min(date) AS first_date, max(date) AS last_date, count(*) AS priced_days, price,
    lag(price) OVER history AS previous_price, lead(min(date)) OVER history AS next_date
FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY date)
        - row_number() OVER (PARTITION BY product_id, price ORDER BY date) AS island
    FROM $product_days
)
GROUP BY product_id, price, island
WINDOW history AS (PARTITION BY product_id ORDER BY min(date))
