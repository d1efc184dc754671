WITH medians AS (
    SELECT category_id, product_id, month, list(price ORDER BY price)[(count(*) + 1) // 2] AS price
    FROM $reported_prices GROUP BY category_id, product_id, month
),
moves AS (
    SELECT
        category_id, this.month, product_id, earlier.price AS previous_price, this.price,
        this.price / earlier.price AS price_ratio, if(price_ratio > 1, 'up', 'down') AS direction
    FROM medians this JOIN medians earlier USING (category_id, product_id)
    WHERE earlier.month = this.month - INTERVAL 1 MONTH AND price_ratio <> 1
)
SELECT
    category_id, month, direction,
    (row_number() OVER (
        PARTITION BY category_id, month, direction
        ORDER BY if(direction = 'up', -1, 1) * round(price_ratio, 9), product_id
    ))::INT AS place,
    product_id, previous_price, price, price_ratio
FROM moves
QUALIFY place <= 3
