WITH observed AS (
    SELECT ancestor_id AS series, date_trunc('month', date) AS period, *
    FROM $stored_prices JOIN $category_tree_closure USING (category_id)
)
SELECT series AS group_id, period AS time_period_month, cpi, cpi_index AS cpi_index_month
FROM $index_of_observed
