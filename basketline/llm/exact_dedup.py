"""Exact deduplication that avoids shuffling the largest duplicate groups.

A Misra-Gries summary finds candidate heavy-hitter digests, which are then counted exactly. The
winning rank of each confirmed heavy hitter is broadcast, so its duplicates are resolved without a
shuffle. Every other digest covers at most `1 / counters` of the rows and is shuffled as usual.

Texts are duplicates if they match after removing spaces, tabs and line breaks; null text is treated
as empty. The longest text is kept, with ties broken by smallest `doc_id`, nulls last. If rows still
tie, as identical rows do, exactly one is kept. Empty input returns an empty result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    length,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
    sha2,
    struct,
    xxhash64,
)

from basketline.llm.frames import WHITESPACE_PATTERN, document_id, sanitized_text
from basketline.schemas import unique_column_name
from basketline.sources.scratch import materialize

HEAVY_HITTER_COUNTERS = 2_000
# Maximum number of per-task summaries to merge.
_SUMMARIES = 2_048


def find_duplicate_groups(
    docs: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row.

    Texts are read once and never shuffled. Other columns are ignored.
    """
    # Generated ids break any remaining ties. Materializing them keeps them stable across retries.
    rank = _dedup_sort_key(monotonically_increasing_id())
    keys_df = materialize(
        docs.select(_text_digest().alias("digest"), rank.alias("rank"))
    )
    heavy_hitters = broadcast(find_heavy_hitters(keys_df, counters))
    digest_window = Window.partitionBy("digest")
    infrequent_df = keys_df.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "winner": F.min("rank").over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    return (
        keys_df.join(heavy_hitters, "digest")
        .unionByName(infrequent_df)
        .select(
            col("rank.doc_id").alias("doc_id"),
            col("winner.doc_id").alias("keep_id"),
            "group_size",
            (col("rank") == col("winner")).alias("kept"),
            col("digest").alias("text_sha256"),
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Keep one row per duplicate group, preserving all input columns regardless of their names."""
    key_col, winner_col, row_number_col = (
        unique_column_name(docs, name) for name in ("own", "best", "place")
    )
    key = struct(
        _text_digest().alias("digest"),
        _dedup_sort_key(xxhash64(sanitized_text())).alias("rank"),
    )
    keys_df = materialize(docs.select(key.alias(key_col)).select(f"{key_col}.*"))
    heavy_hitters = find_heavy_hitters(keys_df, counters).select(
        struct("digest", "winner").alias(winner_col)
    )

    digest = col(key_col)["digest"]
    rank = col(key_col)["rank"]
    return (
        docs.withColumn(key_col, key)
        .join(broadcast(heavy_hitters), digest == col(winner_col)["digest"], "left")
        .filter(col(winner_col).isNull() | (rank == col(winner_col)["winner"]))
        .withColumn(
            row_number_col, row_number().over(Window.partitionBy(digest).orderBy(rank))
        )
        .filter(col(row_number_col) == 1)
        .drop(key_col, winner_col, row_number_col)
    )


def find_heavy_hitters(keys_df: DataFrame, counters: int) -> DataFrame:
    """Return the `winner` (minimum `rank`) and `group_size` of each heavy-hitter `digest`.

    A heavy hitter is a duplicated digest covering more than `1 / counters` of the rows, so there
    are fewer than `counters` of them. Spark's `freqItems` provides the Misra-Gries summary: it has
    no false negatives, and the exact count removes its false positives.
    """
    if not 1 <= counters <= 10_000:
        raise ValueError("counters must be from 1 to 10,000")
    summary = (
        keys_df.select("digest")
        .coalesce(_SUMMARIES)
        .freqItems(["digest"], 1 / counters)
    )
    candidates = summary.select(explode("digest_freqItems").alias("digest"))
    return materialize(
        keys_df.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("rank").alias("winner"), count("*").alias("group_size"))
        .filter(col("group_size") > max(1, keys_df.count() // counters))
    )


def _text_digest() -> Column:
    return sha2(regexp_replace(sanitized_text(), f"{WHITESPACE_PATTERN}+", ""), 256)


def _dedup_sort_key(tie_breaker: Column) -> Column:
    return struct(
        (-length(sanitized_text())).alias("shortness"),
        col("doc_id").isNull().alias("unnamed"),
        document_id(),
        tie_breaker.alias("tie_break"),
    )
