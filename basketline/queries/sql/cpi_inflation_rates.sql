WITH months AS (SELECT time_period_month AS month, * FROM $cpi_monthly),
years AS (
    SELECT month, (
        SELECT CASE WHEN count(cpi) = 12 THEN avg(cpi) END
        FROM months other WHERE datediff('month', other.month, this.month) BETWEEN 0 AND 11
    ) AS cpi
    FROM months this
)
SELECT
    this.time_period_month,
    this.cpi_index_month,
    100 * this.cpi / nullif(last_month.cpi, 0) AS month_on_month,
    100 * this.cpi / nullif(last_year.cpi, 0) AS year_on_year,
    100 * twelve.cpi / nullif(twelve_before.cpi, 0) AS twelve_month_average
FROM months this
LEFT JOIN months last_month ON last_month.month = this.month - INTERVAL 1 MONTH
LEFT JOIN months last_year ON last_year.month = this.month - INTERVAL 12 MONTH
LEFT JOIN years twelve ON twelve.month = this.month
LEFT JOIN years twelve_before ON twelve_before.month = this.month - INTERVAL 12 MONTH
