FROM $trend_series
