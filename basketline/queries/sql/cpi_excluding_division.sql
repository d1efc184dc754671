WITH observed AS (
    SELECT *, date_trunc('month', date) AS period
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT category_id) FROM categories WHERE hierarchy = '1')) AS series
        FROM $stored_prices
    ) repeated
    ANTI JOIN $category_tree_closure tree
        ON tree.category_id = repeated.category_id AND ancestor_id = series
    WHERE series IS NOT NULL
)
SELECT series AS excluded_id, period AS time_period_month, cpi, cpi_index AS cpi_index_month
FROM $index_of_observed
