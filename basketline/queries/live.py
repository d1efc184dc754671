"""Queries that run a streaming job until it has processed all available feed data."""

from pyspark.sql import DataFrame, SparkSession

from basketline.sources.scratch import new_scratch_path
from basketline.sources.tables import Tables
from basketline.streaming.aggregates import (
    DailyIndex,
    DeliveryRuns,
    LatestPrices,
    SlidingCategoryPrices,
)
from basketline.streaming.job import StreamJob, read_feed_stream
from basketline.streaming.lines import CleanFeed, PriceAlerts


def stream_clean_prices(spark: SparkSession, data_folder: str) -> DataFrame:
    """Clean the feed and deduplicate replayed lines."""
    job = CleanFeed(spark, new_scratch_path(spark, "clean-feed"))
    return _run_and_read(job, data_folder)


def stream_price_alerts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the lines priced at more than twice or less than half the product's median price."""
    job = PriceAlerts(
        spark, new_scratch_path(spark, "alerts"), Tables(spark, data_folder).prices
    )
    return _run_and_read(job, data_folder)


def stream_cpi_daily(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the daily index from the feed, updating it with each micro-batch."""
    job = DailyIndex(
        spark, new_scratch_path(spark, "index"), Tables(spark, data_folder).categories
    )
    return _run_and_read(job, data_folder)


def stream_latest_prices(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the latest price for each product and shop."""
    job = LatestPrices(spark, new_scratch_path(spark, "latest-prices"))
    return _run_and_read(job, data_folder)


def stream_sliding_category_prices(spark: SparkSession, data_folder: str) -> DataFrame:
    """Aggregate each category's prices over a sliding seven-day window."""
    job = SlidingCategoryPrices(spark, new_scratch_path(spark, "sliding-prices"))
    return _run_and_read(job, data_folder)


def stream_shop_delivery_runs(spark: SparkSession, data_folder: str) -> DataFrame:
    """Group each shop's consecutive deliveries into sessions."""
    job = DeliveryRuns(spark, new_scratch_path(spark, "delivery-runs"))
    return _run_and_read(job, data_folder)


def _run_and_read(job: StreamJob, data_folder: str) -> DataFrame:
    job.run(
        read_feed_stream(job.spark, Tables(job.spark, data_folder).path("raw_prices"))
    )
    return job.read()
