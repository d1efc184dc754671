WITH lines AS (
    SELECT
        line_id,
        coalesce(shop, 'unknown') AS shop,
        date_trunc('month', received_at)::DATE AS month,
        CASE WHEN line_id IN (SELECT line_id FROM $clean_feed) THEN received_at::DATE - date END AS lag,
        count(*) AS copies
    FROM $parsed_feed
    GROUP BY ALL
)
SELECT
    shop, month, count(*) AS lines, sum(copies - 1)::BIGINT AS replays,
    count(*) - count(lag) AS rejected, count(*) FILTER (lag > 7) AS late,
    avg(lag) AS mean_lag, max(lag)::INT AS max_lag
FROM lines
GROUP BY ALL
