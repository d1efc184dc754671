SELECT time_period_month AS time_period, cpi, cpi_index_month AS cpi_index FROM $cpi_monthly
