"""A Bloom filter that finds most rows with no match in another table, without shuffling them."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from basketline.schemas import unique_column_name
from basketline.sources.scratch import materialize

FILTER_BYTES = 32 << 20
# Gives a false positive rate of about 1%.
_BYTES_PER_KEY = 2
_BLOCK_WORDS = 16


def split_by_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches in `table` and definite non-matches.

    The key types must be the same on both sides. The table's keys are broadcast as a Bloom filter
    of at most `FILTER_BYTES`, so `rows` is not shuffled. Exceeding the filter's capacity only adds
    false positives to the first result.
    """
    num_bytes = min(table.count() * _BYTES_PER_KEY, FILTER_BYTES)
    num_blocks = max(1, math.ceil(num_bytes / (8 * _BLOCK_WORDS)))
    hash_col, block_col, words_col = (
        unique_column_name(rows, f"filter_{n}") for n in ("hash", "block", "words")
    )

    def hash_to_index(shift: int, modulus: int) -> Column:
        return (shiftrightunsigned(hash_col, shift) % modulus).cast("int")

    def with_block(df: DataFrame) -> DataFrame:
        return df.withColumn(hash_col, xxhash64(*keys)).withColumn(
            block_col, hash_to_index(32, num_blocks)
        )

    one = lit(1).cast("long")
    bits = (
        call_function("shiftleft", one, hash_to_index(shift, 64))
        for shift in (0, 6, 12)
    )
    mask = reduce(lambda a, b: a.bitwiseOR(b), bits)
    word_index = hash_to_index(18, _BLOCK_WORDS)
    word_aggs = (
        bit_or(when(word_index == n, mask).otherwise(0)) for n in range(_BLOCK_WORDS)
    )
    # Repartition first: map-side aggregation would shuffle a whole filter from every task.
    by_block = (
        with_block(table.select(*keys))
        .select(block_col, hash_col)
        .repartition(block_col)
        .groupBy(block_col)
    )
    bloom = materialize(by_block.agg(array(*word_aggs).alias(words_col)))

    probed = with_block(rows).join(broadcast(bloom), block_col, "left")
    may_match = col(words_col)[word_index].bitwiseAND(mask).eqNullSafe(mask)
    candidates, unmatched = (
        probed.filter(cond).drop(hash_col, block_col, words_col)
        for cond in (may_match, ~may_match)
    )
    return candidates, unmatched
