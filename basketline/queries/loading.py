"""Queries that clean the feed, load it into tables and read from the database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketline.config import BASE_WINDOW
from basketline.functions.parsing import Notation
from basketline.operators import cleaning
from basketline.plans.compaction import get_monthly_file_stats
from basketline.plans.price_table import (
    PriceTable,
    summarize_by_month,
    split_by_receipt_period,
)
from basketline.plans.quarantine import Quarantine
from basketline.plans.refresh import PublishedIndex
from basketline.sources.database import Database
from basketline.sources.scratch import materialize, new_scratch_path
from basketline.sources.tables import Tables

REPAIR_NOTATION = Notation(("d/M/yyyy", "yyyy年M月d日", "yyyy-M-dTH:m:s"), ("¥", "元"))

BASE_PRICE_REQUEST = """
    SELECT category_id, avg(price) FILTER (WHERE abs(price) < double('infinity')) AS base_price
    FROM commodity_prices
    WHERE category_id IS NOT NULL AND date BETWEEN :start_date AND :end_date
    GROUP BY category_id
"""


def clean_prices(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the feed's valid rows as five typed columns."""
    return cleaning.clean_prices(Tables(spark, data_folder).raw_prices)


def price_quarantine(spark: SparkSession, data_folder: str) -> DataFrame:
    """Quarantine the feed's invalid rows and return them with all their rejection reasons."""
    quarantine = Quarantine(spark, new_scratch_path(spark, "quarantine"))
    quarantine.add("feed", Tables(spark, data_folder).feed)
    return quarantine.read()


def quarantine_repair(spark: SparkSession, data_folder: str) -> DataFrame:
    """Reparse rejected rows with extra date formats and currency symbols; report which recover."""
    feed = Tables(spark, data_folder).feed
    table = PriceTable(spark, new_scratch_path(spark, "prices"))
    quarantine = Quarantine(spark, new_scratch_path(spark, "quarantine"))
    table.load("feed", feed)
    quarantine.add("feed", feed)
    return quarantine.repair(REPAIR_NOTATION, table)


def load_price_table(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load the feed into a price table, one batch per receipt year, and summarize it by month."""
    table = PriceTable(spark, new_scratch_path(spark, "prices"))
    batches = split_by_receipt_period(Tables(spark, data_folder).feed, "year")
    # Submit the last batch twice to simulate a retry after a lost acknowledgement.
    for batch in batches + batches[-1:]:
        table.load(*batch)
    return summarize_by_month(table.read())


def price_table_compaction(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compact a table loaded monthly; report each month's rows and file counts before and after."""
    table = PriceTable(spark, new_scratch_path(spark, "prices"))
    batches = split_by_receipt_period(Tables(spark, data_folder).feed, "month")
    for batch in batches:
        table.load(*batch)

    def count_files_by_month(column_name: str) -> DataFrame:
        file_stats = get_monthly_file_stats(table.read())
        return file_stats.select(
            col("month").cast("date"), col("files").alias(column_name)
        )

    files_before = materialize(count_files_by_month("files_before"))
    table.compact()
    for batch in batches[:1]:
        table.load(*batch)
    monthly_summary = summarize_by_month(table.read()).select(
        "month", "row_count", "price_sum"
    )
    return monthly_summary.join(files_before, "month").join(
        count_files_by_month("files_after"), "month"
    )


def price_upsert(spark: SparkSession, data_folder: str) -> DataFrame:
    """Upsert the feed into a copy of the price history and return each row with its merge action."""
    tables = Tables(spark, data_folder)
    table = PriceTable(spark, new_scratch_path(spark, "prices"))
    table.append("history", tables.prices, gather=False)
    table.merge("feed", tables.feed)
    return table.read_with_actions()


def cpi_incremental_refresh(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the published monthly index before and after an incremental refresh from the feed."""
    tables = Tables(spark, data_folder)
    categories = tables.categories
    published_index = PublishedIndex(spark, new_scratch_path(spark, "index"))
    published_index.publish(tables.prices, categories)
    published_index.refresh(
        "feed", cleaning.clean_prices(tables.raw_prices), categories
    )
    return published_index.revisions()


def database_query(spark: SparkSession, data_folder: str) -> DataFrame:
    """Query the database for base prices using SQL with named parameters."""
    parameters = {"start_date": BASE_WINDOW.start, "end_date": BASE_WINDOW.end}
    return Database.of_folder(spark, data_folder).query(BASE_PRICE_REQUEST, parameters)


def table_preview(spark: SparkSession, data_folder: str) -> DataFrame:
    """Preview three product rows to verify that the table is readable and non-empty."""
    return Database.of_folder(spark, data_folder).preview("products").require_rows()
