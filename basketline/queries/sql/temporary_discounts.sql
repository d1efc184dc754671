WITH spells AS $price_spells
SELECT
    this.product_id,
    this.first_date AS start_date,
    this.next_date AS recovery_date,
    this.previous_price AS price_before,
    this.price AS discount_price,
    later.price AS price_after,
    this.price / least(this.previous_price, later.price) AS price_ratio
FROM spells this
JOIN spells later ON later.product_id = this.product_id AND later.first_date = this.next_date
WHERE this.previous_price IS NOT NULL AND round(price_ratio, 9) <= 0.9 AND recovery_date - start_date <= 30
