WITH days AS (SELECT time_period_day AS day, cpi_index_day AS value FROM $cpi_daily),
seen AS (FROM days WHERE value IS NOT NULL),
calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date FROM days)
SELECT
    date,
    date IN (SELECT day FROM seen) AS observed,
    (SELECT arg_max(value, day) FROM seen WHERE day <= date) AS cpi_index,
    (SELECT avg(value) FROM seen WHERE day BETWEEN date - 6 AND date) AS mean_7,
    (SELECT avg(value) FROM seen WHERE day BETWEEN date - 29 AND date) AS mean_30
FROM calendar
