"""Data quality audits of the files, feed, basket and stored prices, returned as DataFrames."""
