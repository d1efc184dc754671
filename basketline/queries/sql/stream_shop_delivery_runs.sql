WITH deliveries AS (
    SELECT
        shop, received_at, count(*) AS row_count,
        received_at > lag(received_at) OVER (PARTITION BY shop ORDER BY received_at) + INTERVAL 48 HOUR AS resumes
    FROM $parsed_feed
    WHERE shop IS NOT NULL
    GROUP BY shop, received_at
)
SELECT
    shop, min(received_at) AS first_received, max(received_at) AS last_received,
    sum(row_count)::BIGINT AS row_count
FROM (SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY shop ORDER BY received_at) AS run FROM deliveries)
GROUP BY shop, run
