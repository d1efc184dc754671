"""Built-in queries that run over a folder of Parquet tables with the default configuration.

Each query takes `(spark, data_folder)` and returns a DataFrame. Queries that write data use scratch
space; to keep the output, call the underlying job with a path. The `sql` folder contains
independent DuckDB SQL reference implementations that define the expected results.
"""
