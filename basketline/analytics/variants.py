"""Variants of the headline index for other periods, base windows and price populations.

Variants that produce multiple series aggregate the prices once and replicate only the aggregates.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    datediff,
    explode,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from basketline.config import DEFAULT_CONFIG, DateWindow, IndexConfig
from basketline.functions.numeric import finite_or_null
from basketline.functions.periods import month_of
from basketline.operators import index
from basketline.operators.cleaning import clean_prices, has_shop
from basketline.operators.median import compute_median_bounds
from basketline.operators.observations import ITEM_KEY, filter_valid_prices
from basketline.sources.scratch import materialize


def compute_relatives_by_granularity(
    prices: DataFrame,
    granularities: Sequence[str],
    config: IndexConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute price relatives per `granularity` for all categories, including unweighted ones."""
    sums = index.roll_up(index.aggregate_prices(prices, "day", config), granularities)
    return index.compute_price_relatives(sums, ["granularity"])


def compute_indexes_by_granularity(
    prices: DataFrame,
    categories: DataFrame,
    granularities: Sequence[str],
    config: IndexConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute one index per `granularity`, each rebased to its own first period."""
    sums = index.roll_up(index.aggregate_prices(prices, "day", config), granularities)
    return index.build_index_series(
        sums, index.get_basket_weights(categories, config.level), ["granularity"]
    )


def build_shop_reports(
    feed: DataFrame, categories: DataFrame, config: IndexConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the combined daily and monthly report per named `shop`, using its own base prices."""
    group_cols = ["shop"]
    granularities = ["day", "month"]
    prices = clean_prices(feed.filter(has_shop()), keep=group_cols)
    sums = index.roll_up(
        index.aggregate_prices(prices, "day", config, group_cols),
        granularities,
        group_cols,
    )
    series = index.build_index_series(
        sums,
        index.get_basket_weights(categories, config.level),
        [*group_cols, "granularity"],
    )
    return index.join_daily_to_monthly(
        *index.split_published_series(materialize(series), granularities), group_cols
    )


def compute_index_vintages(
    feed: DataFrame, categories: DataFrame, config: IndexConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the monthly index as of the end of each `vintage_month` in which prices arrived."""
    prices = clean_prices(feed, ["received_at"]).withColumn(
        "received", month_of("received_at")
    )
    in_report = config.report.contains("date")
    in_base = config.base.contains("date")
    # Keep prices outside both windows: they add nothing to the sums but still create a vintage.
    sums = materialize(
        index.aggregate_by_period(
            index.to_totals(prices), "month", in_report, in_base, ["received"]
        )
    )

    # A running total is valid for every vintage until more prices arrive for its category and month.
    arrival_window = Window.partitionBy("category_id", "time_period").orderBy(
        "received"
    )
    running_totals = sums.withColumns(
        {
            **{name: F.sum(name).over(arrival_window) for name in index.SUM_COLUMNS},
            "superseded": lead("received").over(arrival_window),
        }
    ).withColumn("vintages", sums.agg(collect_set("received")).scalar())
    valid_vintages = F.filter(
        "vintages",
        lambda month: (month >= col("received"))
        & coalesce(month < col("superseded"), lit(True)),
    )
    series = index.build_index_series(
        running_totals.withColumn("vintage_month", explode(valid_vintages)),
        index.get_basket_weights(categories, config.level),
        ["vintage_month"],
    )
    return index.to_published_series(series, "month")


def sweep_base_windows(
    prices: DataFrame,
    categories: DataFrame,
    base_windows: Sequence[DateWindow],
    config: IndexConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute the monthly index for each base window, keyed by `base_start` and `base_end`."""
    group_cols = ["base_start", "base_end"]
    windows = (
        struct(lit(b.start).alias(group_cols[0]), lit(b.end).alias(group_cols[1]))
        for b in set(base_windows)
    )
    prices_in_range = prices.filter(
        DateWindow.spanning(config.report, *base_windows).contains("date")
    )
    daily_totals = index.merge_totals(index.to_totals(prices_in_range)).select(
        "*", inline(array(*windows))
    )
    in_base = col("date").between(*map(col, group_cols))
    sums = index.aggregate_by_period(
        daily_totals, "month", config.report.contains("date"), in_base, group_cols
    )
    series = index.build_index_series(
        sums, index.get_basket_weights(categories, config.level), group_cols
    )
    return index.to_published_series(series, "month")


def measure_duplicate_impact(
    prices: DataFrame, categories: DataFrame, config: IndexConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare the monthly index before and after deduplicating price rows."""
    row_counts = (
        prices.filter(config.span.contains("date"))
        .groupBy(
            "product_id",
            "category_id",
            "date",
            finite_or_null(col("price")).alias("price"),
        )
        .count()
    )
    is_distinct = col("distinct")
    variants = row_counts.withColumn("distinct", explode(lit([False, True])))
    totals = index.to_totals(
        variants, copies=when(is_distinct, 1).otherwise(col("count"))
    )
    sums = materialize(index.aggregate_totals(totals, "month", config, ["distinct"]))

    signed_row_count = when(is_distinct, -col("row_count")).otherwise(col("row_count"))
    removed_counts = sums.groupBy("time_period").agg(
        F.sum(signed_row_count).alias("removed_rows")
    )
    comparison = (
        index.build_index_series(
            sums, index.get_basket_weights(categories, config.level), ["distinct"]
        )
        .groupBy("time_period")
        .agg(
            F.max(when(~is_distinct, col("cpi_index"))).alias("cpi_index"),
            F.max(when(is_distinct, col("cpi"))).alias("cpi_distinct"),
            F.max(when(is_distinct, col("cpi_index"))).alias("cpi_index_distinct"),
        )
    )
    return index.to_published_series(
        comparison.join(removed_counts, "time_period"), "month"
    )


def compute_carry_forward_index(
    prices: DataFrame,
    categories: DataFrame,
    config: IndexConfig = DEFAULT_CONFIG,
    max_carry_days: int = 30,
) -> DataFrame:
    """Compute the daily index, forward-filling missing prices for up to `max_carry_days`.

    Each item contributes one price per day. `observed_items` and `carried_items` are daily item
    counts across all categories.
    """
    scan_window = DateWindow(
        config.span.start - timedelta(days=max_carry_days), config.span.end
    )
    item_window = Window.partitionBy(*ITEM_KEY).orderBy("date")
    days_to_next = datediff(lead("date").over(item_window), "date")
    # Pre-aggregate items that share a fill interval before exploding it into daily rows.
    intervals = (
        filter_valid_prices(prices, ITEM_KEY, scan_window)
        .groupBy(*ITEM_KEY, "date")
        .agg(avg("price").alias("price"))
        .withColumn("carried_days", least(days_to_next - 1, lit(max_carry_days)))
        .groupBy("category_id", "date", "carried_days")
        .agg(count("*").alias("items"), F.sum("price").alias("price_sum"))
    )
    daily_totals = materialize(
        intervals.withColumn("age", explode(sequence(lit(0), "carried_days")))
        .groupBy("category_id", date_add("date", "age").alias("date"))
        .agg(
            F.sum("items").alias("price_count"),
            F.sum("price_sum").alias("price_sum"),
            F.sum(when(col("age") == 0, col("items")).otherwise(0)).alias("observed"),
        )
    )
    sums = index.aggregate_totals(
        daily_totals.withColumn("row_count", col("price_count")), "day", config
    )
    item_counts = daily_totals.groupBy(col("date").alias("time_period")).agg(
        F.sum("observed").alias("observed_items"),
        F.sum(col("price_count") - col("observed")).alias("carried_items"),
    )
    series = index.build_index_series(
        sums, index.get_basket_weights(categories, config.level)
    )
    return index.to_published_series(series.join(item_counts, "time_period"), "day")


def compute_median_price_index(
    prices: DataFrame, categories: DataFrame, config: IndexConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the monthly index from exact median prices, which are robust to outliers."""
    in_report = config.report.contains("date")
    in_base = config.base.contains("date")
    # A price can count toward both its month and the base window, which uses a sentinel period.
    base_period = lit(config.report.first_month - timedelta(days=1))
    periods = array(when(in_report, month_of("date")), when(in_base, base_period))
    period_prices = (
        prices.filter(col("category_id").isNotNull() & (in_report | in_base))
        .withColumn("price", finite_or_null(col("price")))
        .withColumn("time_period", explode(periods))
        .dropna(subset="time_period")
    )
    is_base = col("time_period") == base_period
    median = (col("lower") + col("upper")) / 2
    category_window = Window.partitionBy("category_id")
    relatives = (
        compute_median_bounds(period_prices, ["category_id", "time_period"], "price")
        .withColumns(
            {
                "avg_price": median,
                "base_price": F.max(when(is_base, median)).over(category_window),
                "has_base": bool_or(is_base).over(category_window),
            }
        )
        .filter(col("has_base") & ~is_base)
        .transform(index.with_price_index)
    )
    series = index.build_series_from_relatives(
        relatives, index.get_basket_weights(categories, config.level)
    )
    return index.to_published_series(series, "month")
