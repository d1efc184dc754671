"""Estimate the monthly index's sampling error by resampling products."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile, stddev_samp, when

from basketline.config import DEFAULT_CONFIG, IndexConfig
from basketline.operators import index
from basketline.operators.panel import ItemBlock, reduce_items

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(16)])
# The increment and the two mixing steps (shift, multiplier) of the SplitMix64 generator.
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def compute_bootstrap_errors(
    prices: DataFrame,
    categories: DataFrame,
    config: IndexConfig = DEFAULT_CONFIG,
    num_replicates: int = 200,
    seed: int = 1,
) -> DataFrame:
    """Compute monthly `cpi` with a Poisson bootstrap `standard_error` and 95% confidence interval.

    Each replicate weights all rows of a product by one Poisson(1) draw and recomputes the index,
    including base prices. The weights are derived from the product hash, so they are deterministic
    across tasks and reruns. Resampling is a matrix multiplication with the per-product monthly sums.
    """

    def compute_resampled_sums(block: ItemBlock) -> np.ndarray:
        """Return sums of shape (total, replicate, month), with the base window as an extra month."""
        sums = [
            np.column_stack(
                [block.values[monthly_col], block.values[base_col].sum(axis=1)]
            )
            for monthly_col, base_col in zip(
                index.TOTAL_COLUMNS, index.BASE_TOTAL_COLUMNS
            )
        ]
        return _draw_bootstrap_weights(
            block.product_hashes, num_replicates, seed
        ) @ np.stack(sums)

    weights = index.get_basket_weights(categories, config.level)
    sums = index.aggregate_prices(
        prices.dropna(subset="category_id"), "month", config, ["product_id"]
    )
    means = reduce_items(
        sums.withColumnRenamed("time_period", "month"),
        index.SUM_COLUMNS,
        config.span,
        compute_resampled_sums,
        _compute_replicate_means,
        "replicate bigint, avg_price double, base_price double",
    )
    relatives = index.with_price_index(means.withColumnRenamed("month", "time_period"))
    index_levels = index.compute_weighted_index(
        index.join_weights(relatives, weights), ["replicate"]
    )

    is_original = col("replicate") == 0
    resampled_cpi = when(~is_original, col("cpi"))
    has_enough_replicates = F.count(resampled_cpi) >= 2
    return index_levels.groupBy(col("time_period").alias("time_period_month")).agg(
        F.max(when(is_original, col("cpi"))).alias("cpi"),
        stddev_samp(resampled_cpi).alias("standard_error"),
        when(has_enough_replicates, percentile(resampled_cpi, 0.025)).alias(
            "lower_cpi"
        ),
        when(has_enough_replicates, percentile(resampled_cpi, 0.975)).alias(
            "upper_cpi"
        ),
    )


def _draw_bootstrap_weights(
    product_hashes: np.ndarray, num_replicates: int, seed: int
) -> np.ndarray:
    """Draw a weight for each replicate and product. Replicate 0 is the original sample."""
    steps = np.arange(
        seed * num_replicates, (seed + 1) * num_replicates, dtype=np.uint64
    )
    state = product_hashes.view(np.uint64) + steps[:, None] * _SPLITMIX_INCREMENT
    for shift, multiplier in _SPLITMIX_ROUNDS:
        state = (state ^ (state >> np.uint64(shift))) * np.uint64(multiplier)
    draws = np.searchsorted(_POISSON_CDF, state / 2.0**64)
    return np.vstack([np.ones(len(product_hashes)), draws])


def _compute_replicate_means(totals: np.ndarray) -> dict[str, np.ndarray]:
    row_counts, price_counts, price_sums = totals
    means = price_sums / np.where(price_counts > 0, price_counts, np.nan)
    replicate, month = np.nonzero((row_counts[:, :-1] > 0) & (row_counts[:, -1:] > 0))
    return {
        "month": month,
        "replicate": replicate,
        "avg_price": means[replicate, month],
        "base_price": means[replicate, -1],
    }
