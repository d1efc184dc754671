"""Exact medians for groups of any size.

Spark's `median` holds an entire group in one task. Here rows are first counted by value, which is
enough for shelf prices because they repeat. A group that still has too many distinct values is
narrowed in parallel until it fits in one task: clamping values to a range that contains the median
does not change the median.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    element_at,
    greatest,
    least,
    lit,
    percentile_approx,
    when,
)

from basketline.operators.lookup import LookupTable
from basketline.sources.scratch import materialize

VALUES_PER_TASK = 200_000
_BUCKET_BITS = 8


def value_counts(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Materialize the frequency (`copies`) of each `value` per group. Nulls get a count of zero."""
    grouped = rows.groupBy(*keys, col(column).alias("value"))
    return materialize(grouped.agg(count(column).alias("copies")))


def split_skewed_groups(
    counts: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split value counts into groups that fit in one task and skewed groups (None if all fit)."""
    skewed_keys_df = (
        counts.groupBy(*keys).count().filter(col("count") > VALUES_PER_TASK)
    )
    if skewed_keys_df.isEmpty():
        return counts, None
    skewed_lookup = LookupTable(skewed_keys_df, keys)
    return skewed_lookup.join(counts, "left_anti"), skewed_lookup.join(
        counts, "left_semi"
    )


def compute_median_bounds(
    rows: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return each group's `value_count` and `lower` and `upper` medians, equal for odd counts.

    Keys must not be null. Null values are ignored; an all-null group has null bounds.
    """
    bounded_df, skewed_df = split_skewed_groups(value_counts(rows, keys, column), keys)
    while skewed_df is not None:
        narrowed_df, skewed_df = split_skewed_groups(
            materialize(_narrow_to_median_buckets(skewed_df, keys)), keys
        )
        bounded_df = bounded_df.unionByName(narrowed_df)
    return _find_median_ranges(bounded_df, keys, "value", "value")


def _find_median_ranges(
    ranges_df: DataFrame, keys: Sequence[str], low: str, high: str
) -> DataFrame:
    """Return the bounds of the disjoint value ranges that contain each group's median positions."""
    ordered_window = Window.partitionBy(*keys).orderBy(low)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_count = col("through")
    total_count = col("value_count")
    return (
        ranges_df.withColumns(
            {
                "through": F.sum("copies").over(cumulative_window),
                "value_count": F.sum("copies").over(full_window),
            }
        )
        .filter(
            (2 * cumulative_count >= total_count)
            & (2 * (cumulative_count - col("copies")) <= total_count)
        )
        .groupBy(*keys, "value_count")
        .agg(F.min(low).alias("lower"), F.max(high).alias("upper"))
    )


def _narrow_to_median_buckets(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bucket each group's distinct values by quantile and clamp them to the median buckets."""
    num_buckets = 1 << _BUCKET_BITS
    quantiles = [i / num_buckets for i in range(1, num_buckets)]
    boundaries_df = counts.groupBy(*keys).agg(
        percentile_approx("value", quantiles, num_buckets).alias("cuts")
    )

    # Binary search the bucket boundaries, setting one bit of the bucket number at a time.
    bucketed_df = (
        LookupTable(boundaries_df, keys).join(counts).withColumn("bucket", lit(0))
    )
    for bit in reversed(range(_BUCKET_BITS)):
        candidate = col("bucket") + (1 << bit)
        exceeds_boundary = col("value") > element_at("cuts", candidate)
        bucketed_df = bucketed_df.withColumn(
            "bucket", when(exceeds_boundary, candidate).otherwise(col("bucket"))
        )

    ranges_df = bucketed_df.groupBy(*keys, "bucket").agg(
        F.sum("copies").alias("copies"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    clamped_value = least(greatest("value", "lower"), "upper")
    return (
        LookupTable(_find_median_ranges(ranges_df, keys, "low", "high"), keys)
        .join(counts)
        .groupBy(*keys, clamped_value.alias("value"))
        .agg(F.sum("copies").alias("copies"))
    )
