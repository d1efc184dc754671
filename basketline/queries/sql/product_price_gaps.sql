WITH days AS $product_days
SELECT
    earlier.product_id,
    earlier.date + 1 AS gap_start,
    later.date - 1 AS gap_end,
    (later.date - earlier.date - 1)::INT AS gap_days,
    earlier.price AS price_before,
    later.price AS price_after
FROM days earlier
ASOF JOIN days later ON later.product_id = earlier.product_id AND earlier.date < later.date
WHERE gap_days >= 30
