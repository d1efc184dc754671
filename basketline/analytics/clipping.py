"""Category mean prices with outliers removed by iterative sigma clipping.

Prices are first aggregated into value counts. A category-month group with few enough distinct
prices runs all its iterations in a single task. Larger groups stay distributed and are aggregated
once per iteration.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    log,
    pandas_udf,
    sqrt,
    struct,
    when,
)

from basketline.config import REPORT_WINDOW, DateWindow
from basketline.functions.numeric import sum_or_zero, weighted_mean
from basketline.operators.lookup import LookupTable
from basketline.operators.median import split_skewed_groups, value_counts
from basketline.operators.observations import CATEGORY_KEY, get_prices_with_month
from basketline.schemas import to_ddl
from basketline.sources.scratch import materialize, release

_GROUP_KEYS = ["category_id", "month"]
_RESULT_SCHEMA = {
    "kept_rows": "bigint",
    "removed_rows": "bigint",
    "rounds": "int",
    "avg_price": "double",
}
# Added to the clipping threshold so that rounding error does not remove equal prices.
_CLIP_TOLERANCE = 1e-6


def compute_sigma_clipped_means(
    prices: DataFrame, window: DateWindow = REPORT_WINDOW, deviations: float = 3
) -> DataFrame:
    """Compute the sigma-clipped mean price per category and month.

    Each iteration removes all rows whose log price is more than `deviations` standard deviations
    from the mean of the remaining rows. `rounds` counts the iterations that removed any rows.
    """
    if deviations < 1:
        raise ValueError("clipping at less than one deviation can remove every price")
    counts = value_counts(
        get_prices_with_month(prices, CATEGORY_KEY, window), _GROUP_KEYS, "price"
    )
    small_groups, skewed_groups = split_skewed_groups(counts, _GROUP_KEYS)
    skewed_results = (
        ()
        if skewed_groups is None
        else _sigma_clip_distributed(skewed_groups, deviations)
    )
    return reduce(
        DataFrame.unionByName,
        skewed_results,
        _sigma_clip_local(small_groups, deviations),
    )


def _sigma_clip_local(counts: DataFrame, deviations: float) -> DataFrame:
    @pandas_udf(to_ddl(_RESULT_SCHEMA))
    def clip(values: pd.Series, copies: pd.Series) -> pd.DataFrame:
        clipped = map(partial(_sigma_clip, deviations=deviations), values, copies)
        return pd.DataFrame(clipped, columns=list(_RESULT_SCHEMA))

    return (
        counts.groupBy(*_GROUP_KEYS)
        .agg(collect_list(struct("value", "copies")).alias("counts"))
        .select(*_GROUP_KEYS, clip("counts.value", "counts.copies").alias("result"))
        .select(*_GROUP_KEYS, "result.*")
    )


def _sigma_clip(prices: np.ndarray, copies: np.ndarray, deviations: float) -> tuple:
    total_rows = copies.sum()
    for iteration in count():
        log_prices = np.log(prices)
        distance = np.abs(log_prices - np.average(log_prices, weights=copies))
        is_inlier = (
            distance
            <= deviations * np.sqrt(np.average(distance**2, weights=copies))
            + _CLIP_TOLERANCE
        )
        if is_inlier.all():
            return (
                copies.sum(),
                total_rows - copies.sum(),
                iteration,
                np.average(prices, weights=copies),
            )
        prices = prices[is_inlier]
        copies = copies[is_inlier]


def _sigma_clip_distributed(
    counts: DataFrame, deviations: float
) -> Iterator[DataFrame]:
    """Yield the results for the groups that converge in each iteration."""
    copies = col("copies")
    # Clipped prices are set to null, which the aggregates ignore.
    log_price = log("value")
    distance = F.abs(log_price - col("mean"))
    has_converged = col("farthest") <= col("limit")
    for iteration in count():
        # Use two-pass variance: a difference of squares loses precision on near-equal prices.
        means = counts.groupBy(*_GROUP_KEYS).agg(
            weighted_mean(log_price, copies).alias("mean"), F.count("*").alias("rows")
        )
        counts_with_mean = LookupTable(means, _GROUP_KEYS, "rows").join(counts)
        group_stats = counts_with_mean.groupBy(*_GROUP_KEYS, "mean").agg(
            F.sum(when(log_price.isNotNull(), copies)).alias("kept_rows"),
            sum_or_zero(when(log_price.isNull(), copies)).alias("removed_rows"),
            weighted_mean(col("value"), copies).alias("avg_price"),
            (
                deviations * sqrt(weighted_mean(distance**2, copies)) + _CLIP_TOLERANCE
            ).alias("limit"),
            F.max(distance).alias("farthest"),
            F.count("*").alias("rows"),
        )
        stats_lookup = LookupTable(group_stats, _GROUP_KEYS, "rows")
        converged_groups = stats_lookup.table.where(has_converged).withColumn(
            "rounds", lit(iteration)
        )
        yield converged_groups.select(*_GROUP_KEYS, *_RESULT_SCHEMA)
        if stats_lookup.table.where(~has_converged).isEmpty():
            return
        inlier = when(distance <= col("limit"), col("value")).alias("value")
        remaining = materialize(
            stats_lookup.join(counts)
            .where(~has_converged)
            .select(*_GROUP_KEYS, inlier, copies)
        )
        release(counts)
        counts = remaining
