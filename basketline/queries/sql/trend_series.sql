SELECT 'Monthly CPI' AS series, time_period_month AS time_period, cpi_index_month AS cpi_index
FROM $cpi_monthly
UNION ALL
SELECT 'Daily CPI', time_period_day, cpi_index_day FROM $cpi_daily
