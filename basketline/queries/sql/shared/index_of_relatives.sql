-- One index per series, from relatives(series, period, category_id, avg_price, base_price).
SELECT
    *,
    100 * cpi / nullif(first_value(cpi) OVER (PARTITION BY series ORDER BY period), 0) AS cpi_index
FROM (
    SELECT
        series,
        period,
        coalesce(sum(weight), 0) AS total_weight,
        CASE WHEN count(*) FILTER (base_price = 0 AND avg_price <> 0 AND weight <> 0) = 0
            THEN coalesce(sum(100 * avg_price / nullif(base_price, 0) * weight), 0)
                / nullif(sum(weight), 0)
        END AS cpi
    FROM relatives JOIN $leaf_weights USING (category_id)
    GROUP BY ALL
)
