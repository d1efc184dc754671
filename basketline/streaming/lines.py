"""Jobs that deduplicate the feed by `line_id`, regardless of how late a duplicate arrives.

Previously seen IDs are kept in the RocksDB state store, on executor disks and in the checkpoint.
Each batch looks up its own IDs there, in any order, and never reads the output of earlier batches.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from basketline.operators.cleaning import clean_prices, get_rejected_prices
from basketline.quality.prices import (
    find_deviations_from_median,
    build_median_price_lookup,
)
from basketline.schemas import PRICES, QUARANTINE, RAW_PRICES
from basketline.sources.batch_store import BatchStore
from basketline.sources.scratch import materialize
from basketline.streaming.job import ROCKSDB_STATE_SETTINGS, StreamJob

_ALERT_SCHEMA = {
    "line_id": "bigint",
    "product_id": "string",
    "date": "date",
    "price": "double",
    "usual_price": "double",
    "direction": "string",
}


class CleanFeed(StreamJob):
    """Cleans the feed into a price table and quarantines rejected records with their reasons."""

    settings = ROCKSDB_STATE_SETTINGS

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        table_schemas = {
            "prices": {"line_id": "bigint", **PRICES},
            "quarantine": QUARANTINE,
        }
        self._store = BatchStore(spark, self.root, table_schemas)

    def read(self) -> DataFrame:
        return self._store.read("prices")

    def quarantine(self) -> DataFrame:
        """Return the rejected records with their raw values and rejection reasons."""
        return self._store.read("quarantine")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("line_id", *RAW_PRICES).dropDuplicates(["line_id"])

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        raw_df = materialize(batch_df)
        tables = {
            "prices": clean_prices(raw_df, keep=["line_id"]),
            "quarantine": get_rejected_prices(raw_df, keep=["line_id"]),
        }
        _store_batch_if_new(self._store, batch_id, tables)


class PriceAlerts(StreamJob):
    """Emits an alert for each price more than `factor` times above or below the product's median.

    Median prices are computed once from `history_df`, when the job is initialized.
    """

    settings = ROCKSDB_STATE_SETTINGS

    def __init__(
        self, spark: SparkSession, root: str, history_df: DataFrame, factor: float = 2
    ) -> None:
        super().__init__(spark, root)
        self._store = BatchStore(spark, self.root, {"alerts": _ALERT_SCHEMA})
        self._usual = build_median_price_lookup(history_df)
        self._factor = factor

    def read(self) -> DataFrame:
        return self._store.read("alerts")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        prices_df = clean_prices(stream_df, keep=["line_id"]).drop(
            "category_id", "name"
        )
        # Deduplicate after filtering, so only the IDs of alerts are kept in state.
        return find_deviations_from_median(
            prices_df, self._usual, self._factor
        ).dropDuplicates(["line_id"])

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        _store_batch_if_new(self._store, batch_id, {"alerts": materialize(batch_df)})


def _store_batch_if_new(
    store: BatchStore, batch_id: int, tables: Mapping[str, DataFrame]
) -> None:
    """Write a batch unless already stored. Callers must evaluate it first to update the state."""
    if not store.has(f"stream-{batch_id}"):
        with store.new_batch(f"stream-{batch_id}") as batch:
            for name, df in tables.items():
                store.write(batch, name, df)
