"""The persisted price table that the index reads, with batch loads and feed upserts."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, trunc, when

from basketline.functions.numeric import finite_or_null
from basketline.functions.periods import month_of
from basketline.operators.cleaning import clean_prices
from basketline.operators.key_filter import split_by_keys
from basketline.operators.lookup import LookupTable
from basketline.plans.compaction import (
    TARGET_FILE_BYTES,
    plan_target_file_counts,
    write_compacted,
)
from basketline.schemas import PRICES, conform_to_schema
from basketline.sources import storage
from basketline.sources.batch_store import Batch, BatchStore, read_parquet_folders
from basketline.sources.monthly import APPENDED, REWRITTEN, MonthlyTable, collect_months
from basketline.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

MERGE_KEY = ("product_id", "date")


class PriceTable:
    """A Parquet price table partitioned by the month of `date`.

    A load appends files to partitions. A merge rewrites only the affected partitions
    (copy-on-write), and the new files become visible on commit. Each batch id is applied once.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._store = BatchStore(spark, root, {})
        self._months = MonthlyTable(self._store, PRICES)

    def batch_ids(self) -> list[str]:
        return [batch.batch_id for batch in self._store.batches()]

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the given months (yyyy-MM)."""
        return self._months.read(months)

    def read_with_actions(self) -> DataFrame:
        """Read the current rows with the latest batch's `action`: kept, updated or inserted."""
        batches = self._store.batches()
        rewritten = self._months.written(batches[-1], REWRITTEN) if batches else {}
        appended = self._months.written(batches[-1], APPENDED) if batches else {}
        previous = self._months.folders(batches[:-1])
        unchanged = [
            f for month in previous.keys() - rewritten.keys() for f in previous[month]
        ]
        schema = {**PRICES, "action": "string"}
        result_df = read_parquet_folders(
            self._store.spark, schema, list(rewritten.values())
        )
        result_df = result_df.fillna({"action": "kept"})
        for action, folders in (
            ("kept", unchanged),
            ("inserted", list(appended.values())),
        ):
            df = self._months.rows_in(folders)
            result_df = result_df.unionByName(df.withColumn("action", lit(action)))
        return result_df

    def append(self, batch_id: str, prices: DataFrame, gather: bool = True) -> bool:
        """Append typed prices, nulling non-finite ones. Return False if already loaded.

        Set `gather` to False for bulk loads: this skips the shuffle but writes more files.
        """
        prices = conform_to_schema(prices, PRICES).withColumn(
            "price", finite_or_null(col("price"))
        )
        if self._seen(batch_id):
            return False
        with self._store.new_batch(batch_id) as batch:
            self._months.append(batch, prices, gather)
        return True

    def load(self, batch_id: str, raw_df: DataFrame) -> bool:
        """Clean and append a batch of raw records. A batch with a missing column is rejected."""
        return self.append(batch_id, clean_prices(raw_df))

    def merge(self, batch_id: str, feed: DataFrame) -> bool:
        """Upsert the feed's latest record per product and date, replacing all matching rows."""
        if self._seen(batch_id):
            return False
        with scratch_scope(self._store.spark), self._store.new_batch(batch_id) as batch:
            updates_df = materialize(_get_latest_records(feed))
            months = collect_months(updates_df)
            self._months.rewrite(
                batch,
                _upsert_prices(self.read(months), updates_df),
                months,
                gather=False,
            )
        return True

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> set[str]:
        """Compact and return the months with multiple files under a quarter of the target size.

        The new files are committed once their checksum matches, and the batch history is preserved.
        Files written by this instance are deleted when their entire batch is superseded. Files
        from other runs are left for their owner to delete; see `superseded_folders`.
        """
        compacted_months: set[str] = set()
        # Compacted files compress better than small ones, so a month may need a second pass.
        while file_counts := plan_target_file_counts(
            self.read(compacted_months or None), target_bytes
        ):
            with self._store.new_batch(f"compaction:{len(self.batch_ids())}") as batch:
                write_compacted(
                    self.read(file_counts), file_counts, batch.path(REWRITTEN)
                )
            compacted_months.update(file_counts)
        self._store.release([batch.number for batch in self._superseded()])
        return compacted_months

    def superseded_folders(self) -> list[str]:
        """Return the batch folders that are no longer referenced and are safe to delete."""
        return [
            batch.folder for batch in self._superseded() if storage.exists(batch.folder)
        ]

    def _superseded(self) -> list[Batch]:
        batches = self._store.batches()
        partition_folders = self._months.folders(batches).values()
        active_folders = {
            folder.rsplit("/", 2)[0]
            for folders in partition_folders
            for folder in folders
        }
        return [batch for batch in batches if batch.folder not in active_folders]

    def _seen(self, batch_id: str) -> bool:
        is_loaded = self._store.has(batch_id)
        if is_loaded:
            log.info("batch %s is already in %s", batch_id, self._store.root)
        return is_loaded


def split_by_receipt_period(
    feed: DataFrame, period: str
) -> list[tuple[str, DataFrame]]:
    """Split the feed into one named batch per `month` or `year` of receipt, oldest first.

    Each batch is a range filter on `received_at`, so Parquet predicate pushdown can skip the rest.
    """
    grouped = feed.groupBy(trunc(col("received_at").cast("date"), period))
    bounds_df = grouped.agg(
        *(agg_fn("received_at").cast("string") for agg_fn in (F.min, F.max))
    )
    batches = []
    for period_start, *bounds in sorted(bounds_df.collect()):
        in_period = col("received_at").between(
            *(lit(bound).cast("timestamp_ntz") for bound in bounds)
        )
        batches.append((f"received-{period}-{period_start}", feed.filter(in_period)))
    return batches


def summarize_by_month(prices: DataFrame) -> DataFrame:
    """Return monthly summary statistics of a price table, for validating a load."""
    return prices.groupBy(month_of("date").alias("month")).agg(
        count("*").alias("row_count"),
        count_distinct("product_id").alias("product_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("price").alias("price_sum"),
    )


def _get_latest_records(feed: DataFrame) -> DataFrame:
    record = struct("received_at", "line_id", "category_id", "name", "price")
    return (
        clean_prices(feed, keep=["received_at", "line_id"])
        .groupBy(*MERGE_KEY)
        .agg(F.max(record).alias("line"))
        .select(*MERGE_KEY, "line.category_id", "line.name", "line.price")
    )


def _upsert_prices(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert the updates, joining only target rows that may match to avoid shuffling the rest.

    One count per key identifies both the rows to replace and the hot keys.
    """
    candidates_df, unaffected_df = split_by_keys(target_df, updates_df, MERGE_KEY)
    match_counts_df = updates_df.join(
        candidates_df.groupBy(*MERGE_KEY).count(), list(MERGE_KEY), "left"
    )
    action = when(col("count").isNull(), "inserted").otherwise("updated")
    updates_lookup = LookupTable(
        match_counts_df.withColumn("action", action), MERGE_KEY, row_count="count"
    )
    unchanged_df = unaffected_df.unionByName(
        updates_lookup.join(candidates_df, "left_anti")
    )
    unchanged_df = unchanged_df.withColumn("action", lit("kept"))
    return unchanged_df.unionByName(updates_lookup.table).select(*PRICES, "action")
