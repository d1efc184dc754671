"""A `BatchStore` table partitioned by month, so updates rewrite only the affected partitions."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, lit, substring_index

from basketline.schemas import Schema
from basketline.session import session_setting
from basketline.sources import storage
from basketline.sources.batch_store import Batch, BatchStore, read_parquet_folders

APPENDED, REWRITTEN = "appended", "rewritten"
# A task writes up to this many partitions concurrently, then falls back to sorting remaining rows.
_MAX_CONCURRENT_WRITERS = 64


class MonthlyTable:
    """A month-partitioned table whose batches append to partitions or replace them with new copies.

    By default, rows are shuffled by month to minimize the file count. With `gather=False`, each
    task writes its own rows to one file per month, to avoid shuffling or sorting a long history.
    """

    def __init__(self, store: BatchStore, schema: Schema) -> None:
        self._store, self._schema = store, schema
        # Committed batches are immutable, so their folder listings can be cached.
        self._listed: dict[str, dict[str, str]] = {}

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Return the current rows, optionally limited to `months` (formatted as yyyy-MM)."""
        folders = self.folders(self._store.batches())
        selected_months = (
            folders
            if months is None
            else [month for month in months if month in folders]
        )
        return self.rows_in(
            [folder for month in selected_months for folder in folders[month]]
        )

    def rows_in(self, folders: Sequence[str]) -> DataFrame:
        return read_parquet_folders(self._store.spark, self._schema, folders)

    def append(self, batch: Batch, df: DataFrame, gather: bool = True) -> None:
        _write_by_month(df, batch.path(APPENDED), gather)

    def rewrite(
        self, batch: Batch, df: DataFrame, months: Collection[str], gather: bool = True
    ) -> list[str]:
        """Replace the partitions for `months` with `df` and return their new folders."""
        _write_by_month(df, batch.path(REWRITTEN), gather)
        folders = [f"{batch.path(REWRITTEN)}/month={month}" for month in months]
        for folder in folders:
            storage.make_folder(folder)
        return folders

    def folders(self, batches: Sequence[Batch]) -> dict[str, list[str]]:
        """Map each month to the folders that hold its rows after applying `batches` in order."""
        folders: dict[str, list[str]] = {}
        for batch in batches:
            for month, folder in self.written(batch, REWRITTEN).items():
                folders[month] = [folder]
            for month, folder in self.written(batch, APPENDED).items():
                folders.setdefault(month, []).append(folder)
        return folders

    def written(self, batch: Batch, write_mode: str) -> dict[str, str]:
        """Map each month that a completed batch has `APPENDED` to or `REWRITTEN` to its folder."""
        path = batch.path(write_mode)
        if path not in self._listed:
            names = (entry.base_name for entry in storage.list_folder(path))
            partitions = (name for name in names if name.startswith("month="))
            self._listed[path] = {
                name.removeprefix("month="): f"{path}/{name}" for name in partitions
            }
        return self._listed[path]


def month_partition_key(date_col: str = "date") -> Column:
    return coalesce(
        substring_index(col(date_col).cast("string"), "-", 2), lit("undated")
    )


def collect_months(df: DataFrame) -> list[str]:
    return df.agg(collect_set(month_partition_key())).first()[0]


def _write_by_month(df: DataFrame, path: str, gather: bool) -> None:
    with_month_df = df.withColumn("month", month_partition_key())
    if gather:
        # Rebalancing coalesces a small month into one file and splits a large one across tasks.
        with_month_df.hint("rebalance", "month").write.partitionBy("month").parquet(
            path
        )
        return
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    with session_setting(
        df.sparkSession, max_writers_key, str(_MAX_CONCURRENT_WRITERS)
    ):
        # Each open writer buffers its compressed Parquet pages in memory.
        with_month_df.write.partitionBy("month").parquet(path, compression="zstd")
