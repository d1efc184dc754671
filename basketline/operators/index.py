"""The category-weighted price index, computed as a pipeline of lazy transformations.

    prices -> aggregate_prices -> compute_price_relatives -> join_weights
           -> compute_weighted_index -> rebase

Only the first step reads price rows. It aggregates them map-side to one row per category and
period, so neither input volume nor category or product skew affects the shuffle. Later window
functions run over periods or categories, never over prices. The sums are additive across batches
and periods, which incremental refreshes, streaming and roll-ups rely on.

Pass `by` columns to compute many independent indexes in one pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    first,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from basketline.config import BASKET_LEVEL, DEFAULT_CONFIG, IndexConfig
from basketline.functions.numeric import (
    finite_or_null,
    is_positive,
    percent_of,
    sum_or_zero,
)
from basketline.functions.periods import period_start
from basketline.operators.asof import join_nearest

# Row count, non-null price count and price sum, for the report window and for the base window.
TOTAL_COLUMNS = ("row_count", "price_count", "price_sum")
BASE_TOTAL_COLUMNS = ("base_rows", "base_count", "base_sum")
SUM_COLUMNS = (*TOTAL_COLUMNS, *BASE_TOTAL_COLUMNS)

SERIES_LABELS = {"month": "Monthly CPI", "day": "Daily CPI"}


def leaf_weights(categories: DataFrame, level: str = BASKET_LEVEL) -> DataFrame:
    """Return `category_id` and `weight` for every row at the basket level, including duplicates."""
    return categories.filter(col("hierarchy").cast("string") == level).select(
        "category_id", finite_or_null(col("weight").try_cast("double")).alias("weight")
    )


def get_basket_weights(categories: DataFrame, level: str = BASKET_LEVEL) -> DataFrame:
    """Return one row per basket category, summing the weights of duplicate listings."""
    return (
        leaf_weights(categories, level)
        .groupBy("category_id")
        .agg(
            sum_or_zero("weight").alias("weight"),
            count("*").alias("listings"),
            count_if(col("weight") != 0).alias("nonzero_listings"),
            count_if(col("weight") < 0).alias("negative_listings"),
        )
    )


def get_positive_weights(weights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum each category's positive weights, for metrics that use weights as proportions."""
    return (
        weights.filter(col("category_id").isNotNull() & is_positive(col("weight")))
        .groupBy(*by, "category_id")
        .agg(F.sum("weight").alias("weight"))
    )


def to_totals(prices: DataFrame, copies: Column | int = 1) -> DataFrame:
    """Add `TOTAL_COLUMNS`, counting each row `copies` times. Non-finite prices count as null."""
    price = finite_or_null(col("price"))
    return prices.withColumns(
        {
            "row_count": lit(copies),
            "price_count": price.isNotNull().cast("int") * copies,
            "price_sum": price * copies,
        }
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """Sum the totals by category and date."""
    return totals.groupBy("category_id", "date").agg(
        *(F.sum(name).alias(name) for name in TOTAL_COLUMNS)
    )


def aggregate_by_period(
    totals: DataFrame,
    granularity: str,
    in_report: Column,
    in_base: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate totals into `SUM_COLUMNS` per category and period, for both windows in one pass."""
    period = period_start("date", granularity).alias("time_period")
    return totals.groupBy(*by, "category_id", period).agg(
        *(
            sum_or_zero(when(in_window, col(input_col))).alias(output_col)
            for in_window, output_cols in (
                (in_report, TOTAL_COLUMNS),
                (in_base, BASE_TOTAL_COLUMNS),
            )
            for input_col, output_col in zip(TOTAL_COLUMNS, output_cols)
        )
    )


def aggregate_totals(
    totals: DataFrame,
    granularity: str,
    config: IndexConfig = DEFAULT_CONFIG,
    by: Sequence[str] = (),
) -> DataFrame:
    """Apply `aggregate_by_period` to the configured windows, pushing the date filter to the scan."""
    in_report = config.report.contains("date")
    in_base = config.base.contains("date")
    return aggregate_by_period(
        totals.filter(in_report | in_base), granularity, in_report, in_base, by
    )


def aggregate_prices(
    prices: DataFrame,
    granularity: str,
    config: IndexConfig = DEFAULT_CONFIG,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate prices into the counts and sums the index needs, per category and period."""
    return aggregate_totals(to_totals(prices), granularity, config, by)


def merge_sums(sums: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial sums by category and period."""
    return sums.groupBy(*by, "category_id", "time_period").agg(
        *(F.sum(name).alias(name) for name in SUM_COLUMNS)
    )


def roll_up(
    sums: DataFrame, granularities: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Roll up daily sums to each `granularity`. Using sums avoids averaging averages."""
    periods = (
        struct(
            lit(name).alias("granularity"),
            period_start("day", name).alias("time_period"),
        )
        for name in dict.fromkeys(granularities)
    )
    exploded = sums.withColumnRenamed("time_period", "day").select(
        "*", inline(array(*periods))
    )
    # The input has at most one row per category and day. Repartitioning by category lets the
    # roll-up and the downstream base price window share one shuffle.
    return merge_sums(exploded.repartition(*by, "category_id"), [*by, "granularity"])


def compute_price_relatives(sums: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean price, base price and their percentage ratio per category and period.

    Categories with no rows in the base window are dropped. Those whose base rows all have null
    prices are kept, with a null base price.
    """
    category_window = Window.partitionBy(*by, "category_id")
    base_totals = {
        name: F.sum(name).over(category_window) for name in BASE_TOTAL_COLUMNS
    }
    return (
        sums.filter(col("category_id").isNotNull())
        .withColumns(base_totals)
        .filter((col("row_count") > 0) & (col("base_rows") > 0))
        .select(
            *by,
            "time_period",
            "category_id",
            "price_count",
            try_divide("price_sum", "price_count").alias("avg_price"),
            try_divide("base_sum", "base_count").alias("base_price"),
        )
        .transform(with_price_index)
    )


def with_price_index(means: DataFrame) -> DataFrame:
    """Add the price relative as `price_index`; null if either mean is null or the base is zero."""
    return means.withColumn("price_index", percent_of("avg_price", "base_price"))


def join_weights(relatives: DataFrame, weights: DataFrame) -> DataFrame:
    """Join the weights from `get_basket_weights`, dropping categories outside the basket."""
    return relatives.join(weights, "category_id")


def compute_weighted_index(weighted: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `cpi` per period as the weighted sum of relatives over the period's `total_weight`.

    The weight of a null relative stays in the denominator, which lowers the index. The index is
    null if the total weight is zero, or if a weighted category has a nonzero price but a zero base.
    """
    is_unbounded = (
        (col("base_price") == 0)
        & (col("avg_price") != 0)
        & (col("nonzero_listings") > 0)
    )
    weighted_sum = sum_or_zero(col("price_index") * col("weight"))
    return weighted.groupBy(*by, "time_period").agg(
        when(
            count_if(is_unbounded) == 0, try_divide(weighted_sum, F.sum("weight"))
        ).alias("cpi"),
        F.sum("weight").alias("total_weight"),
    )


def rebase(levels: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `cpi_index`, which is 100 in the earliest period; null if that `cpi` is null or zero."""
    base_cpi = first("cpi").over(Window.partitionBy(*by).orderBy("time_period"))
    return levels.select(
        *by, "time_period", "cpi", percent_of("cpi", base_cpi).alias("cpi_index")
    )


def build_series_from_relatives(
    relatives: DataFrame, weights: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Build the rebased series. Each `by` column may come from `relatives` or `weights`."""
    return rebase(compute_weighted_index(join_weights(relatives, weights), by), by)


def build_index_series(
    sums: DataFrame, weights: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Build the index series (`time_period`, `cpi` and `cpi_index`) from aggregated sums."""
    return build_series_from_relatives(compute_price_relatives(sums, by), weights, by)


def to_published_series(series: DataFrame, granularity: str) -> DataFrame:
    """Rename the columns to their published names, which have a granularity suffix."""
    return series.withColumnsRenamed(
        {name: f"{name}_{granularity}" for name in ("time_period", "cpi_index")}
    )


def split_published_series(
    series: DataFrame, granularities: Sequence[str]
) -> list[DataFrame]:
    """Split a multi-granularity DataFrame into one published series per granularity."""
    return [
        to_published_series(
            series.filter(col("granularity") == name).drop("granularity"), name
        )
        for name in granularities
    ]


def compute_price_index(
    prices: DataFrame,
    categories: DataFrame,
    granularity: str = "month",
    config: IndexConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Build the full index pipeline as one lazy plan that scans the prices once."""
    sums = aggregate_prices(prices, granularity, config)
    return to_published_series(
        build_index_series(sums, get_basket_weights(categories, config.level)),
        granularity,
    )


def join_daily_to_monthly(
    daily: DataFrame, monthly: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each published day (`cpi_x`) to the month (`cpi_y`) with the nearest start date.

    Days from about the 17th onwards match the following month.
    """
    return join_nearest(
        daily.withColumnRenamed("cpi", "cpi_x"),
        monthly.withColumnRenamed("cpi", "cpi_y"),
        "time_period_day",
        "time_period_month",
        by,
    )


def build_trend_table(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Union both published series into a labelled, long-format table for a trend chart."""

    def label_series(series: DataFrame, granularity: str) -> DataFrame:
        return series.select(
            lit(SERIES_LABELS[granularity]).alias("series"),
            col(f"time_period_{granularity}").alias("time_period"),
            col(f"cpi_index_{granularity}").alias("cpi_index"),
        )

    return label_series(monthly, "month").unionByName(label_series(daily, "day"))
