"""Standalone queries for each cleaning and index step, used to trace how a value is derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from basketline.config import BASE_WINDOW, REPORT_WINDOW, IndexConfig
from basketline.functions.numeric import finite_or_null
from basketline.functions.parsing import format_date, parse_date, parse_number
from basketline.functions.periods import GRANULARITIES, period_start
from basketline.operators import cleaning, index
from basketline.plans.report import IndexReport
from basketline.schemas import PRICES, TREND
from basketline.sources.csv_tables import read_csv_table, write_csv_table
from basketline.sources.scratch import new_scratch_path
from basketline.sources.tables import Tables


def parse_dates(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the raw and parsed date for each feed row."""
    feed = Tables(spark, data_folder).feed
    return feed.select(
        "line_id", "change_date", parse_date(col("change_date")).alias("date")
    )


def coerce_numeric(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the raw and parsed price for each feed row."""
    feed = Tables(spark, data_folder).feed
    return feed.select("line_id", "price", parse_number(col("price")).alias("number"))


def project_rename(spark: SparkSession, data_folder: str) -> DataFrame:
    """Parse the feed into the five price columns without filtering any rows."""
    return cleaning.parse_prices(Tables(spark, data_folder).raw_prices)


def drop_invalid_dates(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return feed rows with a valid date."""
    return project_rename(spark, data_folder).filter(cleaning.has_date())


def filter_positive_price(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return feed rows with a positive price."""
    return project_rename(spark, data_folder).filter(cleaning.has_valid_price())


def filter_required_keys(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return feed rows with both a product ID and a category ID."""
    return project_rename(spark, data_folder).filter(cleaning.has_required_ids())


def format_dates(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the cleaned feed with dates formatted as strings for file output."""
    prices = cleaning.clean_prices(Tables(spark, data_folder).raw_prices)
    return prices.withColumn("date", format_date(col("date")))


def union_batches(spark: SparkSession, data_folder: str) -> DataFrame:
    """Union the price history and cleaned feed, keeping duplicates and nulling non-finite prices."""
    tables = Tables(spark, data_folder)
    history = tables.prices.withColumn("price", finite_or_null(col("price")))
    return history.unionByName(cleaning.clean_prices(tables.raw_prices))


def price_csv_sink(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the cleaned feed to a CSV price table and read it back."""
    prices = cleaning.clean_prices(Tables(spark, data_folder).raw_prices)
    return read_csv_table(
        spark, write_csv_table(prices, new_scratch_path(spark, "prices")), PRICES
    )


def fill_category_nulls(spark: SparkSession, data_folder: str) -> DataFrame:
    """Fill missing values in the categories table with -1."""
    return cleaning.fill_missing(Tables(spark, data_folder).categories)


def filter_date_window(spark: SparkSession, data_folder: str) -> DataFrame:
    """Filter stored prices to the report window and replace non-finite prices with null."""
    prices = Tables(spark, data_folder).prices.filter(REPORT_WINDOW.contains("date"))
    return prices.withColumn("price", finite_or_null(col("price")))


def period_buckets(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count stored price rows per day and map each day to its period at every granularity."""
    daily_counts = (
        Tables(spark, data_folder)
        .prices.groupBy("date")
        .agg(count("*").alias("price_rows"))
    )
    period_columns = (
        period_start("date", grain).alias(f"time_period_{grain}")
        for grain in GRANULARITIES
    )
    return daily_counts.select(*period_columns, "price_rows")


def leaf_weights(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the weights at the basket level of the category hierarchy."""
    return index.leaf_weights(Tables(spark, data_folder).categories)


def base_prices(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each category's mean price over the base window."""
    base_config = IndexConfig(base=BASE_WINDOW, report=BASE_WINDOW)
    aggregates = index.aggregate_prices(
        Tables(spark, data_folder).prices, "year", base_config
    )
    mean_price = try_divide(F.sum("base_sum"), F.sum("base_count"))
    return aggregates.groupBy("category_id").agg(mean_price.alias("base_price"))


def monthly_category_prices(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each category's monthly mean price within the report window."""
    return _compute_period_means(Tables(spark, data_folder).prices, "month")


def daily_category_prices(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each category's daily mean price within the report window."""
    return _compute_period_means(Tables(spark, data_folder).prices, "day")


def sort_by_period(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the daily category means sorted by date and category."""
    return daily_category_prices(spark, data_folder).orderBy(
        "time_period", "category_id"
    )


def join_base_prices(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return monthly category means with their base prices, excluding categories without one."""
    return index.compute_price_relatives(
        index.aggregate_prices(Tables(spark, data_folder).prices, "month")
    )


def join_weights(spark: SparkSession, data_folder: str) -> DataFrame:
    """Join the monthly price relatives of basket categories to their weights."""
    weighted_relatives = _compute_weighted_relatives(spark, data_folder)
    return weighted_relatives.select(
        "time_period", "category_id", "price_index", "weight", "listings"
    )


def weighted_index(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the monthly index before rebasing, with each month's total contributing weight."""
    return index.compute_weighted_index(_compute_weighted_relatives(spark, data_folder))


def rebase_index(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the monthly index before and after rebasing, without the index job's validation."""
    return index.rebase(weighted_index(spark, data_folder))


def report_csv_sink(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the trend table to a single CSV report file and read it back."""
    tables = Tables(spark, data_folder)
    report = IndexReport.calculate(tables.prices, tables.categories)
    return read_csv_table(
        spark, report.write_trend(new_scratch_path(spark, "report")), TREND
    )


def _compute_period_means(prices: DataFrame, granularity: str) -> DataFrame:
    aggregates = index.aggregate_prices(prices, granularity).filter(
        col("row_count") > 0
    )
    mean_price = try_divide("price_sum", "price_count")
    return aggregates.select(
        "time_period", "category_id", mean_price.alias("avg_price")
    )


def _compute_weighted_relatives(spark: SparkSession, data_folder: str) -> DataFrame:
    weights = index.get_basket_weights(Tables(spark, data_folder).categories)
    return index.join_weights(join_base_prices(spark, data_folder), weights)
