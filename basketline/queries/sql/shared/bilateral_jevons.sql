WITH priced AS $item_months
SELECT category_id, a.month AS from_month, b.month AS to_month, geomean(b.price / a.price) AS ratio
FROM priced a JOIN priced b USING (category_id, product_id)
GROUP BY ALL
