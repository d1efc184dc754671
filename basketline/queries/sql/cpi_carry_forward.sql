WITH item_days AS (
    SELECT product_id, category_id, date, avg(price) AS price
    FROM $stored_prices
    WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND date IS NOT NULL AND price > 0
    GROUP BY ALL
),
observed AS (
    SELECT
        0 AS series, product_id, category_id, day AS period, day AS date,
        arg_min(price, age) AS price, min(age) AS age
    FROM (SELECT *, date + age AS day FROM (SELECT *, unnest(range(31))::INT AS age FROM item_days))
    GROUP BY product_id, category_id, day
),
items AS (
    SELECT period, count(*) FILTER (age = 0) AS observed_items, count(*) FILTER (age > 0) AS carried_items
    FROM observed GROUP BY ALL
)
SELECT period AS time_period_day, cpi, cpi_index AS cpi_index_day, observed_items, carried_items
FROM $index_of_observed JOIN items USING (period)
