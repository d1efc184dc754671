"""Restatement of the price history and index as source files are added, corrected or deleted."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, count, explode, lit, trunc

from basketline.config import DEFAULT_CONFIG, IndexConfig
from basketline.operators import index
from basketline.operators.cleaning import clean_prices
from basketline.operators.lookup import LookupTable
from basketline.plans.refresh import SERIES_SCHEMA, STORED_SUMS_SCHEMA
from basketline.schemas import PRICES
from basketline.sources import storage
from basketline.sources.batch_store import Batch, BatchStore
from basketline.sources.csv_files import PRICE_COLUMNS, audit_files
from basketline.sources.listing import list_files
from basketline.sources.monthly import MonthlyTable, month_partition_key, collect_months
from basketline.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

# A file is reprocessed when any of these fields differs from its ledger entry.
_FILE_VERSION_SCHEMA = {
    "path": "string",
    "size_bytes": "bigint",
    "modified_ms": "bigint",
    "read_as": "string",
}
_TABLES = {
    "files": {
        **_FILE_VERSION_SCHEMA,
        "status": "string",
        "rows_loaded": "bigint",
        "months": "array<string>",
    },
    "sums": STORED_SUMS_SCHEMA,
    "counts": {"time_period": "date", "rows": "bigint"},
    "series": SERIES_SCHEMA,
}


class RestatedHistory:
    """Cleaned prices kept in sync with a source folder, with one index version per run.

    A run reads only new and modified files, and rewrites and reaggregates only the affected months.
    Prices, ledger and series are committed atomically, so a run can be interrupted and retried at
    any point. All runs against a store must use the same date windows.
    """

    def __init__(
        self, spark: SparkSession, root: str, config: IndexConfig = DEFAULT_CONFIG
    ) -> None:
        self._store = BatchStore(spark, root, _TABLES)
        self._prices = MonthlyTable(self._store, {"path": "string", **PRICES})
        self._config = config

    def prices(self) -> DataFrame:
        """Return the cleaned prices with their source file `path`."""
        return self._prices.read()

    def files(self) -> DataFrame:
        """Return every file found by the last run, with its audit `status` and `rows_loaded`."""
        return self._store.read_latest("files")

    def run(
        self, folder: str, categories: DataFrame, encoding: str | None = None
    ) -> None:
        """Apply the folder's additions, changes and deletions, and publish a new index version."""
        spark = self._store.spark
        windows_label = self._config.windows_label
        if not storage.exists(storage.qualify_path(spark, folder)):
            raise FileNotFoundError(f"there is no folder {folder}")
        previous_batches = self._store.batches()
        if previous_batches and not previous_batches[0].batch_id.endswith(
            windows_label
        ):
            raise ValueError(f"the index at {self._store.root} has other windows")

        with scratch_scope(spark), self._store.new_batch(
            f"{len(previous_batches)}_{windows_label}"
        ) as batch:
            listing = list_files(spark, folder).withColumn(
                "read_as", lit(encoding or "detected")
            )
            ledger_df = self.files()
            join_keys = list(_FILE_VERSION_SCHEMA)
            audited = audit_files(
                materialize(listing.join(ledger_df, join_keys, "left_anti")),
                encoding=encoding,
            )
            added_df = materialize(
                clean_prices(audited.records(PRICE_COLUMNS), keep=["path"])
            )
            months, restated_df = self._restate(
                batch, ledger_df.join(listing, join_keys, "left_anti"), added_df
            )
            self._publish(batch, months, restated_df, categories)

            load_stats_df = added_df.groupBy("path").agg(
                count("*").alias("rows_loaded"),
                collect_set(month_partition_key()).alias("months"),
            )
            new_entries_df = (
                listing.join(audited.files.select("path", "status"), "path")
                .join(load_stats_df, "path", "left")
                .fillna({"rows_loaded": 0})
                .select(*ledger_df.columns)
            )
            unchanged_df = ledger_df.join(listing, join_keys, "left_semi")
            self._store.write(batch, "files", unchanged_df.unionByName(new_entries_df))
        log.info("edition %d restated %d months", batch.number, len(months))

    def revisions(self) -> DataFrame:
        """Compare each month's row count and index values across the last two versions."""
        batches = self._store.batches()
        month_column = "time_period_month"
        versions = {"before": batches[-2:-1], "after": batches[-1:]}
        before_df, after_df = (
            self._store.read("series", version).toDF(
                month_column, f"cpi_{suffix}", f"cpi_index_{suffix}"
            )
            for suffix, version in versions.items()
        )
        joined_df = before_df.join(after_df, month_column, "full")
        for suffix, version in versions.items():
            counts = self._store.read("counts", version).toDF(
                month_column, f"rows_{suffix}"
            )
            joined_df = joined_df.join(counts, month_column, "left").fillna(
                {f"rows_{suffix}": 0}
            )
        value_columns = [*before_df.columns[1:], *after_df.columns[1:]]
        return joined_df.select(
            month_column, "rows_before", "rows_after", *value_columns
        )

    def _restate(
        self, batch: Batch, stale_files_df: DataFrame, added_df: DataFrame
    ) -> tuple[set[str], DataFrame]:
        """Rewrite months affected by stale files or added rows; return them and their new rows."""
        stale_lookup = LookupTable(
            stale_files_df.select("path", "rows_loaded", "months"),
            ["path"],
            "rows_loaded",
        )
        stale_months = stale_lookup.table.select(explode("months")).distinct().collect()
        months = {*collect_months(added_df), *(month for (month,) in stale_months)}
        restated_df = stale_lookup.join(
            self._prices.read(months), "left_anti"
        ).unionByName(added_df)
        return months, self._prices.rows_in(
            self._prices.rewrite(batch, restated_df, months)
        )

    def _publish(
        self,
        batch: Batch,
        months: set[str],
        restated_df: DataFrame,
        categories: DataFrame,
    ) -> None:
        def replace_months(table: str, updates_df: DataFrame) -> DataFrame:
            existing_df = self._store.read_latest(table)
            unchanged_df = existing_df.filter(
                ~month_partition_key("time_period").isin(*months)
            )
            return self._store.write(batch, table, unchanged_df.unionByName(updates_df))

        by_month = restated_df.groupBy(trunc("date", "month").alias("time_period"))
        replace_months("counts", by_month.agg(count("*").alias("rows")))
        sums = replace_months(
            "sums", index.aggregate_prices(restated_df, "month", self._config)
        )
        series = index.build_index_series(
            sums, index.get_basket_weights(categories, self._config.level)
        )
        self._store.write(batch, "series", index.to_published_series(series, "month"))
