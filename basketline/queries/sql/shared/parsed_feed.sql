-- Every feed row, typed, with the row as it was sent.
WITH markers AS $missing_markers,
shaped AS (
    SELECT
        raw_prices AS sent,
        CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast(trim(price, ' ') AS DOUBLE) END AS number,
        CASE WHEN regexp_full_match(
            trim(change_date, ' '),
            '[0-9]{8}|[0-9]{4}(-[0-9]{1,2}-|/[0-9]{1,2}/)[0-9]{1,2}( [0-9]{1,2}(:[0-9]{1,2}){2})?'
        ) THEN try_strptime(
            trim(change_date, ' '),
            ['%Y%m%d', '%Y-%m-%d', '%Y/%m/%d', '%Y-%m-%d %H:%M:%S', '%Y/%m/%d %H:%M:%S']
        )::DATE END AS day
    FROM raw_prices
)
SELECT
    sent,
    sent.line_id,
    CASE WHEN sent.product_id NOT IN (FROM markers) THEN sent.product_id END AS product_id,
    CASE WHEN sent.category_id NOT IN (FROM markers) THEN sent.category_id END AS category_id,
    CASE WHEN sent.name NOT IN (FROM markers) THEN sent.name END AS name,
    CASE WHEN isfinite(number) THEN number END AS price,
    CASE WHEN year(day) > 0 THEN day END AS date,
    CASE WHEN sent.shop NOT IN (FROM markers) THEN sent.shop END AS shop,
    sent.received_at
FROM shaped
