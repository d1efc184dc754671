"""Row counts for the inputs to the index calculation."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    count_if,
    create_map,
    explode,
    inline,
    lit,
    size,
    struct,
    when,
)

from basketline.functions.numeric import sum_or_zero
from basketline.functions.periods import period_start

log = logging.getLogger(__name__)


def count_inputs(
    price_aggregates: DataFrame, weights: DataFrame, granularities: Sequence[str]
) -> DataFrame:
    """Count the index inputs, returning one row per granularity.

    `price_aggregates` must be at least as fine-grained as every requested granularity.

    `base_prices`, `period_means` and `weights` are pre-join counts and include the null category.
    `joined_rows` counts the period means that join to a base and a weight, once per category
    listing. `invalid_base_rows` counts the joined rows whose base price is missing.
    """
    has_report_rows = col("row_count") > 0
    category_stats = price_aggregates.groupBy("category_id").agg(
        (F.sum("base_rows") > 0).alias("has_base"),
        (F.sum("base_count") == 0).alias("base_missing"),
        *(
            size(
                collect_set(when(has_report_rows, period_start("time_period", name)))
            ).alias(name)
            for name in granularities
        ),
    )

    def build_counts_struct(granularity: str) -> Column:
        joined_rows = when(col("has_base"), col(granularity) * col("listings"))
        return struct(
            lit(granularity).alias("granularity"),
            count_if("has_base").alias("base_prices"),
            sum_or_zero(granularity).alias("period_means"),
            sum_or_zero("listings").alias("weights"),
            sum_or_zero("negative_listings").alias("negative_weights"),
            sum_or_zero(joined_rows).alias("joined_rows"),
            sum_or_zero(when(col("base_missing"), joined_rows)).alias(
                "invalid_base_rows"
            ),
        )

    return (
        category_stats.join(weights, "category_id", "full")
        .agg(array(*map(build_counts_struct, granularities)).alias("counts"))
        .select(inline("counts"))
    )


def unpivot_input_counts(counts: DataFrame) -> DataFrame:
    """Unpivot the pre-join counts from `count_inputs` into `stage` and `row_count` columns."""
    stage_counts = create_map(
        *(lit("base_prices"), "base_prices"),
        *(concat("granularity", lit("_prices")), "period_means"),
        *(lit("weights"), "weights"),
    )
    return counts.select(explode(stage_counts).alias("stage", "row_count")).distinct()


def log_input_counts(counts: DataFrame) -> list[Row]:
    """Collect, log and return the rows from `count_inputs`.

    Warns about missing base prices and negative weights, both of which distort the index.
    """
    rows = counts.collect()
    for row in rows:
        log.info(
            "%(granularity)s index: %(base_prices)d base prices, %(period_means)d period means, "
            "%(weights)d weights",
            row.asDict(),
        )
        if row.invalid_base_rows:
            log.warning(
                "%(granularity)s index: %(invalid_base_rows)d of %(joined_rows)d inputs have no "
                "base price and pull the index down",
                row.asDict(),
            )
    if rows and rows[0].negative_weights:
        log.warning(
            "%d weights are negative and count as such", rows[0].negative_weights
        )
    return rows
