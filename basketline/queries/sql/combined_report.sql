SELECT time_period_day, d.cpi AS cpi_x, cpi_index_day, time_period_month, m.cpi AS cpi_y, cpi_index_month
FROM $cpi_daily d, LATERAL (
    FROM $cpi_monthly ORDER BY abs(time_period_month - time_period_day), time_period_month LIMIT 1
) m
