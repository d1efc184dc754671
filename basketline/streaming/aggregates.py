"""Jobs that maintain running aggregates of the feed in streaming state.

State size grows with the number of categories, days, products and shops, not with the record count.
"""

from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    date_add,
    explode,
    session_window,
    struct,
)

from basketline.config import DEFAULT_CONFIG, IndexConfig
from basketline.operators import index
from basketline.operators.cleaning import clean_prices, has_shop, shop_or_unknown
from basketline.schemas import Schema
from basketline.sources.batch_store import BatchStore, KeyedTable
from basketline.sources.scratch import materialize
from basketline.streaming.job import ROCKSDB_STATE_SETTINGS, StreamJob


class _OverwriteJob(StreamJob):
    """Overwrites its entire result, which should be small, after every micro-batch."""

    output_mode = "complete"
    schema: ClassVar[Schema]

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._store = BatchStore(spark, self.root, {"result": self.schema})

    def read(self) -> DataFrame:
        return self._store.read_latest("result")

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Idempotent: a replayed batch writes the same result again.
        with self._store.new_batch() as batch:
            self._store.write(batch, "result", batch_df)
        self._store.release(range(batch.number - 1))


class _UpsertJob(StreamJob):
    """Upserts only the rows that each micro-batch changed."""

    output_mode = "update"
    schema: ClassVar[Schema]
    keys: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._table = KeyedTable(spark, self.root, self.schema, self.keys)

    def read(self) -> DataFrame:
        return self._table.read()

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Idempotent: a replayed batch upserts the same rows again.
        self._table.upsert(batch_df)


class DailyIndex(_OverwriteJob):
    """Maintains the daily index. Late data can revise past days, base prices and the first day."""

    schema = {"time_period_day": "date", "cpi": "double", "cpi_index_day": "double"}

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        categories: DataFrame,
        config: IndexConfig = DEFAULT_CONFIG,
    ) -> None:
        super().__init__(spark, root)
        self._weights = index.get_basket_weights(categories, config.level)
        self._config = config

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return index.aggregate_prices(clean_prices(stream_df), "day", self._config)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize so that state is saved: with an empty basket, Spark could skip the aggregation.
        series_df = index.build_index_series(materialize(batch_df), self._weights)
        super().store_batch(index.to_published_series(series_df, "day"), batch_id)


class DeliveryRuns(_OverwriteJob):
    """Groups each shop's deliveries into sessions that end after `gap_duration` of inactivity."""

    schema = {
        "shop": "string",
        "first_received": "timestamp_ntz",
        "last_received": "timestamp_ntz",
        "row_count": "bigint",
    }
    # Merge sessions before the shuffle to avoid sending all of a large shop's rows to one task.
    settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }

    def __init__(
        self, spark: SparkSession, root: str, gap_duration: str = "48 hours"
    ) -> None:
        super().__init__(spark, root)
        self._silence = gap_duration

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter(has_shop())
            .groupBy("shop", session_window("received_at", self._silence))
            .agg(
                F.min("received_at").alias("first_received"),
                F.max("received_at").alias("last_received"),
                count("*").alias("row_count"),
            )
        )


class LatestPrices(_UpsertJob):
    """Tracks the latest price per product and shop, by `date`, `received_at`, then `line_id`."""

    schema = {
        "product_id": "string",
        "shop": "string",
        "category_id": "string",
        "name": "string",
        "price": "double",
        "date": "date",
        "line_id": "bigint",
    }
    keys = ("product_id", "shop")
    # With one entry per product and shop, the state is too large for the executor heap.
    settings = ROCKSDB_STATE_SETTINGS

    def transform(self, stream_df: DataFrame) -> DataFrame:
        record = struct(
            "date", "received_at", "line_id", "category_id", "name", "price"
        )
        return (
            clean_prices(stream_df, keep=["line_id", "shop", "received_at"])
            .groupBy("product_id", shop_or_unknown().alias("shop"))
            .agg(F.max(record).alias("line"))
            .select(*self.keys, "line.*")
        )


class SlidingCategoryPrices(_UpsertJob):
    """Computes daily price statistics per category over a trailing `days`-day calendar window."""

    schema = {
        "category_id": "string",
        "window_end": "date",
        "price_count": "bigint",
        "avg_price": "double",
        "min_price": "double",
        "max_price": "double",
    }
    keys = ("category_id", "window_end")

    def __init__(self, spark: SparkSession, root: str, days: int = 7) -> None:
        super().__init__(spark, root)
        self._days = days

    def transform(self, stream_df: DataFrame) -> DataFrame:
        window_ends = array(*(date_add("date", offset) for offset in range(self._days)))
        return (
            clean_prices(stream_df)
            .select("category_id", "price", explode(window_ends).alias("window_end"))
            .groupBy(*self.keys)
            .agg(
                count("*").alias("price_count"),
                avg("price").alias("avg_price"),
                F.min("price").alias("min_price"),
                F.max("price").alias("max_price"),
            )
        )
