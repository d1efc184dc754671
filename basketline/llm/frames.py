"""Spark helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    coalesce,
    col,
    floor,
    lit,
    make_valid_utf8,
    shiftright,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from basketline.llm.words import SLICE_BYTES, iter_text_slices
from basketline.memory import trimmed

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SUM_BLOCK_SIZE = 16_384
_SUM_TASKS = 512


def sanitized_text() -> Column:
    """Return `text` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def map_texts(
    batch_fn: Callable[[pa.StringArray], Sequence],
    schema: pa.Schema,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Return a struct per document; `batch_fn` maps a batch of whole texts to one array per field."""

    @arrow_udf(from_arrow_schema(schema))
    def apply(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.record_batch(list(batch_fn(batch)), names=schema.names)
            .cast(schema)
            .to_struct_array()
            for batch in iter_text_slices(texts, max_bytes)
        ]
        return trimmed(pa.chunked_array(chunks, pa.struct(schema)).combine_chunks())

    return apply(sanitized_text())


def with_struct_fields(df: DataFrame, struct: Column, schema: pa.Schema) -> DataFrame:
    """Add the struct's fields as top-level columns, replacing columns with the same names."""
    return df.withColumns({name: struct[name] for name in schema.names})


def sum_over_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: Sequence[int],
) -> np.ndarray:
    """Sum the fixed-shape arrays that `partition_fn` returns for each partition.

    Arrays are split into blocks and aggregated in two stages, so neither the work per task nor
    the data collected to the driver is proportional to the number of partitions.
    """
    schema = "block long, team long, values array<double>"
    column_names = ["block", "team", "values"]

    def to_record_batch(
        block_start: int, partition_group: int, values: np.ndarray
    ) -> pa.RecordBatch:
        list_array = pa.ListArray.from_arrays(
            [0, len(values)], pa.array(values, pa.float64())
        )
        return pa.record_batch(
            [[block_start], [partition_group], list_array], names=column_names
        )

    def compute_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = trimmed(partition_fn(batches)).ravel()
        for start in range(0, len(flat), _SUM_BLOCK_SIZE):
            if (values := flat[start : start + _SUM_BLOCK_SIZE]).any():
                yield to_record_batch(start, 0, values)

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            total += (
                batch["values"].flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
            )
        yield to_record_batch(batch["block"][0].as_py(), 0, total)

    blocks = df.mapInArrow(compute_blocks, schema)
    blocks = blocks.withColumn("team", floor(spark_partition_id() / _SUM_TASKS))
    partial_sums = blocks.groupBy("block", "team").applyInArrow(sum_blocks, schema)
    block_sums = (
        partial_sums.groupBy("block").applyInArrow(sum_blocks, schema).toArrow()
    )
    result = np.zeros(int(np.prod(shape)))
    for start, values in zip(block_sums["block"].to_pylist(), block_sums["values"]):
        result[start : start + len(values)] = values.values.to_numpy()
    return result.reshape(shape)


def bounded_sample(df: DataFrame, max_rows: int) -> pa.Table:
    """Sample the distinct rows with the smallest hashes, independent of partitioning.

    Only about `2 * max_rows` rows are shuffled, regardless of input size.
    """
    sample_key = uniform(xxhash64(*df.columns))
    distinct_count = df.agg(approx_count_distinct(sample_key)).first()[0]
    candidates = df.where(sample_key * distinct_count <= 2 * max_rows + 100).distinct()
    return candidates.orderBy(sample_key).limit(max_rows).toArrow()


def uniform(hash_col: Column) -> Column:
    """Map a 64-bit hash to the interval [0, 1), preserving order."""
    return shiftright(hash_col, 11) / 2**53 + 0.5
