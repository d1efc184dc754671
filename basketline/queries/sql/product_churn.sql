WITH histories AS (
    SELECT category_id, product_id, list(month) AS months FROM $item_months GROUP BY ALL
),
states AS (
    SELECT
        category_id,
        month,
        list_contains(months, month) AS is_active,
        list_contains(months, (month - INTERVAL 1 MONTH)::DATE) AS was_active,
        list_min(months) = month AS is_first
    FROM (
        SELECT *, unnest(generate_series(DATE '2025-05-01', DATE '2028-05-01', INTERVAL 1 MONTH))::DATE AS month
        FROM histories
    )
)
SELECT
    category_id,
    month,
    count(*) FILTER (is_active) AS active,
    count(*) FILTER (is_first) AS entering,
    count(*) FILTER (is_active AND was_active) AS continuing,
    count(*) FILTER (is_active AND NOT was_active AND NOT is_first) AS reentering,
    count(*) FILTER (was_active AND NOT is_active) AS leaving
FROM states
GROUP BY ALL
