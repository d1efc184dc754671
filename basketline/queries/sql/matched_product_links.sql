WITH items AS $item_months
SELECT
    this.category_id,
    this.month,
    count(*) AS matched_items,
    100 * geomean(this.price / earlier.price) AS jevons,
    100 * avg(this.price / earlier.price) AS carli,
    100 * sum(this.price) / sum(earlier.price) AS dutot
FROM items this JOIN items earlier USING (category_id, product_id)
WHERE earlier.month = this.month - INTERVAL 1 MONTH
GROUP BY ALL
