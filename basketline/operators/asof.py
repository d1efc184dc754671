"""As-of join on the nearest date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, struct, when


def join_nearest(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join each left row to the right row with the same `by` keys and the nearest date.

    Matches may be in either direction and at any distance; ties go to the earlier row. Left rows
    with no match or a null join key get nulls. Only the `by` columns may appear on both sides.

    The sides are unioned and windowed with one shuffle and one sort, avoiding a pairwise join.
    Aggregate both to one row per `by` key and date first, so that each window partition is bounded
    by the number of dates rather than the number of observations.
    """
    right_cols = [name for name in right.columns if name not in by]
    duplicate_cols = sorted(set(right_cols) & set(left.columns))
    if duplicate_cols:
        raise ValueError(
            f"both sides have {', '.join(duplicate_cols)}; rename them on one side"
        )

    # Pack each right row into a struct so its null fields are never filled from another row.
    candidates = right.dropna(subset=[*by, right_on]).select(
        *by, col(right_on).alias(left_on), struct(*right_cols).alias("_candidate")
    )
    is_left = col("_candidate").isNull()
    window = Window.partitionBy(*by).orderBy(left_on)
    neighbours = left.unionByName(candidates, allowMissingColumns=True).withColumns(
        {
            "_before": expr("lag(_candidate) IGNORE NULLS").over(window),
            "_after": expr("lead(_candidate) IGNORE NULLS").over(window),
        }
    )

    day = col(left_on)
    before = col("_before")
    after = col("_after")
    is_after_closer = before.isNull() | (after[right_on] - day < day - before[right_on])
    nearest = when(day.isNotNull(), when(is_after_closer, after).otherwise(before))
    return (
        neighbours.filter(is_left)
        .withColumn("_nearest", nearest)
        .select(*left.columns, "_nearest.*")
    )
