"""Queries for the headline index, its report and the statistics published with it."""

from pyspark.sql import DataFrame, SparkSession

from basketline.analytics import inflation, uncertainty, variants
from basketline.operators.index import compute_price_index
from basketline.plans.report import IndexReport, calculate_index
from basketline.schemas import REPORT
from basketline.sources.csv_tables import read_csv_table
from basketline.sources.scratch import new_scratch_path
from basketline.sources.tables import Tables


def cpi_monthly(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the monthly index, rebased so that its first month is 100."""
    tables = Tables(spark, data_folder)
    return calculate_index(tables.prices, tables.categories, "month")


def cpi_daily(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the daily index, rebased so that its first day is 100."""
    tables = Tables(spark, data_folder)
    return calculate_index(tables.prices, tables.categories, "day")


def combined_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write and read back the report that joins each day's index to the nearest month's."""
    tables = Tables(spark, data_folder)
    report = IndexReport.calculate(tables.prices, tables.categories)
    return read_csv_table(
        spark, report.write_combined(new_scratch_path(spark, "report")), REPORT
    )


def trend_series(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the rebased daily and monthly series on a shared time axis for charting."""
    tables = Tables(spark, data_folder)
    return IndexReport.calculate(tables.prices, tables.categories).trend


def price_relatives(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each category's monthly and daily mean price as a percentage of its base price."""
    return variants.compute_relatives_by_granularity(
        Tables(spark, data_folder).prices, ["month", "day"]
    )


def cpi_inflation_rates(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute month-over-month, year-over-year and trailing 12-month inflation measures."""
    tables = Tables(spark, data_folder)
    return inflation.compute_inflation_rates(
        compute_price_index(tables.prices, tables.categories, "month")
    )


def cpi_daily_smoothed(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the gap-filled daily index and its 7-day and 30-day moving averages."""
    tables = Tables(spark, data_folder)
    return inflation.smooth_daily_index(
        compute_price_index(tables.prices, tables.categories, "day")
    )


def cpi_contributions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each category's contribution, in points, to the monthly index and its change."""
    tables = Tables(spark, data_folder)
    return inflation.compute_category_contributions(tables.prices, tables.categories)


def cpi_core_measures(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the weighted median, trimmed mean and breadth of yearly category price changes."""
    tables = Tables(spark, data_folder)
    return inflation.compute_core_inflation(tables.prices, tables.categories)


def cpi_bootstrap_error(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate the monthly index's standard error and 95% interval by resampling products."""
    tables = Tables(spark, data_folder)
    return uncertainty.compute_bootstrap_errors(tables.prices, tables.categories)


def seasonal_factors(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each category's seasonal factors and seasonally adjusted monthly prices."""
    return inflation.compute_seasonal_factors(Tables(spark, data_folder).prices)
