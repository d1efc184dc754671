"""Quarantine and reprocessing of feed records rejected during cleaning."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from basketline.functions.parsing import Notation
from basketline.operators.cleaning import (
    has_valid_price,
    is_valid_row,
    parse_prices,
    get_rejected_prices,
)
from basketline.plans.price_table import PriceTable
from basketline.schemas import PRICES, QUARANTINE
from basketline.sources.batch_store import Batch, BatchStore

_REPAIR_PREFIX = "repair:"
_TABLES = {
    "quarantine": QUARANTINE,
    "outcomes": {"line_id": "bigint", **PRICES, "recovered": "boolean"},
}


class Quarantine:
    """A store of rejected records in their raw form, with their rejection reasons."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._store = BatchStore(spark, root, _TABLES)

    def read(self) -> DataFrame:
        """Read the records still invalid after the last repair, plus those rejected since."""
        batches = self._store.batches()
        last_repair = max(
            (batch.number for batch in _get_repair_batches(batches)), default=1
        )
        return self._store.read("quarantine", batches[last_repair - 1 :])

    def add(self, batch_id: str, feed: DataFrame) -> None:
        """Quarantine a feed batch's rejected records, unless the batch was already added."""
        if not self._store.has(f"feed:{batch_id}"):
            with self._store.new_batch(f"feed:{batch_id}") as batch:
                self._store.write(
                    batch, "quarantine", get_rejected_prices(feed, keep=["line_id"])
                )

    def repair(self, notation: Notation, price_table: PriceTable) -> DataFrame:
        """Reparse with a more lenient notation and move valid records to the feed's price table.

        Return every reparsed record with a `recovered` flag. Recovered records are saved and
        removed from quarantine in one commit, and the price table loads each repair batch only
        once, so an interrupted repair is completed by the next one.
        """
        quarantined_df = self.read().withColumn("sent", struct(*QUARANTINE))
        parsed_df = parse_prices(quarantined_df, ["line_id", "sent"], notation)
        outcome_columns = {
            "recovered": is_valid_row(),
            "price": when(has_valid_price(), col("price")),
        }
        with self._store.new_batch(
            f"{_REPAIR_PREFIX}{len(self._store.batches())}"
        ) as batch:
            outcomes_df = self._store.write(
                batch, "outcomes", parsed_df.withColumns(outcome_columns)
            )
            self._store.write(
                batch, "quarantine", parsed_df.filter(~is_valid_row()).select("sent.*")
            )

        loaded_ids = set(price_table.batch_ids())
        for repair_batch in _get_repair_batches(self._store.batches()):
            if (
                batch_id := f"{_REPAIR_PREFIX}{posixpath.basename(repair_batch.folder)}"
            ) not in loaded_ids:
                price_table.append(
                    batch_id,
                    self._store.read("outcomes", [repair_batch]).filter("recovered"),
                )
        return outcomes_df


def _get_repair_batches(batches: Sequence[Batch]) -> list[Batch]:
    return [batch for batch in batches if batch.batch_id.startswith(_REPAIR_PREFIX)]
