WITH days AS (
    SELECT category_id, product_id, date, month, min(price) AS price
    FROM $reported_prices GROUP BY ALL
)
SELECT
    this.category_id,
    this.month,
    count(*) AS comparisons,
    count(*) FILTER (this.price > earlier.price) AS rises,
    count(*) FILTER (this.price < earlier.price) AS falls,
    (rises + falls) / comparisons AS change_share,
    avg(100 * this.price / earlier.price) FILTER (this.price > earlier.price) AS mean_rise,
    avg(100 * this.price / earlier.price) FILTER (this.price < earlier.price) AS mean_fall
FROM days this
ASOF JOIN days earlier ON earlier.category_id = this.category_id
    AND earlier.product_id = this.product_id AND this.date > earlier.date
GROUP BY this.category_id, this.month
