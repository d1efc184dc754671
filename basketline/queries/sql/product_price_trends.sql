SELECT
    product_id,
    count(*) AS price_count,
    100 * exp(365 * regr_slope(ln(price), day)) AS yearly_index,
    exp(regr_intercept(ln(price), day) + regr_slope(ln(price), day) * max(day)) AS fitted_price
FROM (SELECT *, date - DATE '2027-01-01' AS day FROM $reported_prices WHERE product_id IS NOT NULL)
GROUP BY ALL
HAVING max(day) - min(day) >= 90
