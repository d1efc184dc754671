-- The geometric mean price of every product that the catalog lists in exactly one way.
SELECT product_id, listed.category_id, geomean(price) AS actual_price
FROM (FROM (SELECT DISTINCT * FROM products) QUALIFY count(*) OVER (PARTITION BY product_id) = 1) listed
JOIN $reported_prices USING (product_id)
WHERE listed.category_id IS NOT NULL
GROUP BY ALL
