"""Incremental refresh of a published monthly index without rescanning the price history."""

import logging

from pyspark.sql import DataFrame, SparkSession

from basketline.config import DEFAULT_CONFIG, IndexConfig
from basketline.operators import index
from basketline.sources.batch_store import BatchStore

log = logging.getLogger(__name__)

STORED_SUMS_SCHEMA = {
    "category_id": "string",
    "time_period": "date",
    **{
        name: "double" if name.endswith("_sum") else "bigint"
        for name in index.SUM_COLUMNS
    },
}
SERIES_SCHEMA = {
    "time_period_month": "date",
    "cpi": "double",
    "cpi_index_month": "double",
}


class PublishedIndex:
    """A monthly index series stored with its underlying sums per category and month.

    A refresh merges in a batch's sums and recomputes the series, so late-arriving prices revise
    past months and base prices exactly as a full run would. Sums and series are replaced atomically.
    """

    def __init__(
        self, spark: SparkSession, root: str, config: IndexConfig = DEFAULT_CONFIG
    ) -> None:
        self._store = BatchStore(
            spark, root, {"sums": STORED_SUMS_SCHEMA, "series": SERIES_SCHEMA}
        )
        self._config = config
        # The sums are valid only for these date windows, so the initial batch id includes them.
        self._history_id = f"history_{config.windows_label}"

    def publish(self, history: DataFrame, categories: DataFrame) -> bool:
        """Publish the initial version. Return False if one already exists."""
        if self._store.batches():
            self._require_history()
        return self._add(self._history_id, history, categories)

    def refresh(self, batch_id: str, prices: DataFrame, categories: DataFrame) -> bool:
        """Apply a batch of cleaned prices. Return False if it was already applied."""
        self._require_history()
        return self._add(batch_id, prices, categories)

    def series(self) -> DataFrame:
        return self._store.read_latest("series")

    def revisions(self) -> DataFrame:
        """Compare each month before and after the last refresh; new months have null old values."""
        before_df = self._store.read("series", self._store.batches()[-2:-1])
        before_df = before_df.toDF(
            "time_period_month", "cpi_before", "cpi_index_before"
        )
        after_df = self.series().toDF(
            "time_period_month", "cpi_after", "cpi_index_after"
        )
        return before_df.join(after_df, "time_period_month", "right")

    def _require_history(self) -> None:
        if not self._store.has(self._history_id):
            raise ValueError(
                f"no index with these windows is published at {self._store.root}"
            )

    def _add(self, batch_id: str, prices: DataFrame, categories: DataFrame) -> bool:
        if self._store.has(batch_id):
            log.info("batch %s is already in the index", batch_id)
            return False
        batch_sums = index.aggregate_prices(prices, "month", self._config)
        merged_sums = index.merge_sums(
            batch_sums.unionByName(self._store.read_latest("sums"))
        )
        with self._store.new_batch(batch_id) as batch:
            sums = self._store.write(batch, "sums", merged_sums)
            series = index.build_index_series(
                sums, index.get_basket_weights(categories, self._config.level)
            )
            self._store.write(
                batch, "series", index.to_published_series(series, "month")
            )
        return True
