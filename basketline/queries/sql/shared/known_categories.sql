-- Every named product, with its category if the catalog gives it exactly one.
SELECT product_id, if(count(DISTINCT category_id) = 1, min(category_id), NULL) AS known_category
FROM products
WHERE product_id IS NOT NULL
GROUP BY ALL
HAVING count(name) > 0
