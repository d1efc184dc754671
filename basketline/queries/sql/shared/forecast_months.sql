-- The months to forecast for each basket category with a year of history, and what happened in them.
WITH means AS $category_months,
seasoned AS (
    SELECT category_id FROM means WHERE month < '2027-11-01' GROUP BY ALL HAVING count(*) >= 12
    INTERSECT
    SELECT category_id FROM $leaf_weights
)
SELECT category_id, month, price AS actual_price
FROM (
    SELECT *, unnest(range(DATE '2027-11-01', DATE '2028-05-01', INTERVAL 1 MONTH))::DATE AS month
    FROM seasoned
)
LEFT JOIN means USING (category_id, month)
