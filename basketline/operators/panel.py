"""Distributed matrix statistics over each category's item-by-month panel.

Multilateral indexes and resampling need only sums over items, such as a month-by-month matrix.
Items are partitioned by item key, each task computes a partial aggregate of its blocks, and the
final step sums these fixed-size results per category. No task has to hold an entire category.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, collect_list, lit, struct, xxhash64

from basketline.config import DateWindow
from basketline.functions.periods import month_number
from basketline.operators.observations import ITEM_KEY


@dataclass(frozen=True)
class ItemBlock:
    """A subset of one category's items. Matrices have a row per item and a column per month."""

    product_hashes: np.ndarray
    present: np.ndarray
    values: Mapping[str, np.ndarray]


def reduce_items(
    panel_df: DataFrame,
    value_columns: Sequence[str],
    window: DateWindow,
    summarize: Callable[[ItemBlock], np.ndarray],
    finalize: Callable[[np.ndarray], Mapping[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Sum `summarize` over each category's item blocks and convert the sum to rows with `finalize`.

    `panel_df` has one row per item and `month` in the window, with non-null `value_columns`.
    `finalize` returns `month`, as offsets into the window, and the columns in `schema`, using NaN
    for null.
    """
    first_month = lit(window.first_month)
    month_offset = (month_number("month") - month_number(first_month)).alias("position")
    num_months = window.month_count

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            block
            for batch in batches
            for block in _iter_item_blocks(batch, value_columns, num_months)
        )
        for category, group in groupby(blocks, key=itemgetter(0)):
            total = sum(summarize(block) for _, block in group)
            row = {
                "category_id": [category],
                "shape": [total.shape],
                "total": [total.tobytes()],
            }
            yield pa.record_batch(row)

    def merge_partial_sums(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = (row for batch in batches for row in batch.to_pylist())
        total = sum(
            np.frombuffer(row["total"]).reshape(row["shape"]) for row in partial_sums
        )
        columns = {
            name: pa.array(data, from_pandas=True)
            for name, data in finalize(total).items()
        }
        yield pa.record_batch(
            {"category_id": pa.repeat(key[0], len(columns["month"])), **columns}
        )

    return (
        panel_df.groupBy(*ITEM_KEY)
        .agg(collect_list(struct(month_offset, *value_columns)).alias("cells"))
        .select("category_id", xxhash64("product_id").alias("product_hash"), "cells")
        .sortWithinPartitions("category_id")
        .mapInArrow(
            compute_partial_sums,
            "category_id string, shape array<bigint>, total binary",
        )
        .groupBy("category_id")
        .applyInArrow(merge_partial_sums, f"category_id string, month bigint, {schema}")
        .withColumn("month", add_months(first_month, col("month").cast("int")))
    )


def _iter_item_blocks(
    batch: pa.RecordBatch, value_columns: Sequence[str], num_months: int
) -> Iterator[tuple[str, ItemBlock]]:
    """Yield one dense block per category from a batch of items sorted by category."""
    cells = batch["cells"].flatten()
    cell_indices = (
        pc.list_parent_indices(batch["cells"]).to_numpy(),
        cells.field("position").to_numpy(),
    )

    def to_dense_matrix(data: np.ndarray | float) -> np.ndarray:
        dense = np.zeros((batch.num_rows, num_months))
        dense[cell_indices] = data
        return dense

    presence_mask = to_dense_matrix(1.0)
    matrices = {
        name: to_dense_matrix(cells.field(name).to_numpy()) for name in value_columns
    }
    hashes = batch["product_hash"].to_numpy()
    category_runs = pc.run_end_encode(batch["category_id"])
    run_ends = category_runs.run_ends.to_pylist()
    for category, row_slice in zip(
        category_runs.values.to_pylist(), map(slice, [0, *run_ends], run_ends)
    ):
        block_values = {name: dense[row_slice] for name, dense in matrices.items()}
        yield category, ItemBlock(
            hashes[row_slice], presence_mask[row_slice], block_values
        )
