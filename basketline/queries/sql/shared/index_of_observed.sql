-- One index per series, from observed(series, period, category_id, price, date).
WITH relatives AS (
    SELECT *
    FROM (
        SELECT series, period::DATE AS period, category_id, avg(price) AS avg_price
        FROM observed WHERE date BETWEEN '2025-05-17' AND '2028-05-15' GROUP BY ALL
    )
    JOIN (
        SELECT series, category_id, avg(price) AS base_price
        FROM observed WHERE date BETWEEN '2025-05-17' AND '2026-05-17' GROUP BY ALL
    ) USING (series, category_id)
)
FROM $index_of_relatives
