"""Metrics published alongside an index: inflation rates, contributions and underlying trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    greatest,
    last,
    lead,
    least,
    lit,
    sequence,
    try_divide,
    unix_date,
    when,
)

from basketline.config import DEFAULT_CONFIG, REPORT_WINDOW, DateWindow, IndexConfig
from basketline.functions.numeric import percent_of, weighted_mean
from basketline.functions.periods import (
    previous_year_value,
    previous_month_value,
    month_range_window,
)
from basketline.operators import index
from basketline.operators.observations import (
    CATEGORY_KEY,
    fill_missing_months,
    compute_monthly_means,
    compute_yoy_ratios,
)
from basketline.sources.scratch import materialize

# A ratio must exceed this to count as a rise. The margin above 100 absorbs rounding error.
RISING_RATIO = 100.000001
_SHARE_TOLERANCE = 1e-12


def compute_inflation_rates(monthly_index: DataFrame) -> DataFrame:
    """Compute month-on-month, year-on-year and 12-month average rates for each published month.

    100 means no change. A rate is null if any month it depends on is missing or null.
    """
    month_column = "time_period_month"

    def rolling_12_month_mean(end_offset: int) -> Column:
        rolling_window = month_range_window(
            (), end_offset - 11, end_offset, month_column
        )
        return when(
            count("cpi").over(rolling_window) == 12, avg("cpi").over(rolling_window)
        )

    return monthly_index.select(
        month_column,
        "cpi_index_month",
        percent_of("cpi", previous_month_value("cpi", (), month_column)).alias(
            "month_on_month"
        ),
        percent_of("cpi", previous_year_value("cpi", (), month_column)).alias(
            "year_on_year"
        ),
        percent_of(rolling_12_month_mean(0), rolling_12_month_mean(-12)).alias(
            "twelve_month_average"
        ),
    )


def smooth_daily_index(daily_index: DataFrame) -> DataFrame:
    """Fill date gaps in the published daily index and add 7-day and 30-day moving averages.

    Days that were not `observed` are forward-filled but excluded from the averages.
    """
    day = col("time_period_day")
    fill_end = coalesce(date_sub(lead(day).over(Window.orderBy(day)), 1), day)
    calendar = (
        daily_index.withColumn("until", fill_end)
        .withColumn("date", explode(sequence(day, "until")))
        .withColumn("value", when(col("date") == day, col("cpi_index_day")))
    )
    date_window = Window.orderBy(unix_date("date"))
    return calendar.select(
        "date",
        col("value").isNotNull().alias("observed"),
        last("value", ignorenulls=True).over(date_window).alias("cpi_index"),
        avg("value").over(date_window.rangeBetween(-6, 0)).alias("mean_7"),
        avg("value").over(date_window.rangeBetween(-29, 0)).alias("mean_30"),
    )


def compute_category_contributions(
    prices: DataFrame, categories: DataFrame, config: IndexConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each category's contribution to the monthly `cpi` in `points`, and its monthly change.

    A category contributes 0 in months where it has no prices, so its absence shows up as a change.
    """
    relatives = index.compute_price_relatives(
        index.aggregate_prices(prices, "month", config)
    )
    weighted = materialize(
        index.join_weights(
            relatives, index.get_basket_weights(categories, config.level)
        )
    )
    month = col("time_period").alias("month")
    total_weights = (
        index.compute_weighted_index(weighted)
        .dropna(subset="cpi")
        .select(month, "total_weight")
    )
    observed = weighted.select("category_id", month, "weight", "price_index")
    points_change = col("points") - previous_month_value("points", CATEGORY_KEY)
    return (
        fill_missing_months(observed, CATEGORY_KEY, config.report)
        .fillna(0)
        .join(total_weights, "month")
        .withColumn("weight_share", try_divide("weight", "total_weight"))
        .withColumn("points", col("weight_share") * col("price_index"))
        .select(
            col("month").alias("time_period_month"),
            "category_id",
            "weight_share",
            "points",
            F.round(points_change, 6).alias("points_change"),
        )
    )


def compute_core_inflation(
    prices: DataFrame,
    categories: DataFrame,
    config: IndexConfig = DEFAULT_CONFIG,
    trim: float = 0.1,
) -> DataFrame:
    """Compute monthly core inflation measures from year-on-year category price ratios.

    Ratios are sorted ascending and their weight shares accumulated to get `weighted_median` and
    `trimmed_mean`, which drops a `trim` share of the weight from each tail. `rising_share` is the
    weight share of categories whose prices rose.
    """
    month_window = Window.partitionBy("month")
    cumulative_window = month_window.orderBy("ratio", "category_id")
    ratio = col("ratio")
    share = col("share")
    cum_share = col("through")
    retained_share = least(cum_share, lit(1 - trim)) - greatest(
        cum_share - share, lit(trim)
    )
    return (
        compute_yoy_ratios(prices, config.report)
        .join(
            index.get_positive_weights(index.leaf_weights(categories, config.level)),
            "category_id",
        )
        .withColumn("share", col("weight") / F.sum("weight").over(month_window))
        .withColumn("through", F.sum(share).over(cumulative_window))
        .groupBy("month")
        .agg(
            count("*").alias("category_count"),
            F.min(when(cum_share >= 0.5 - _SHARE_TOLERANCE, ratio)).alias(
                "weighted_median"
            ),
            weighted_mean(ratio, greatest(retained_share, lit(0))).alias(
                "trimmed_mean"
            ),
            F.sum(when(ratio > RISING_RATIO, share).otherwise(0)).alias("rising_share"),
        )
    )


def compute_seasonal_factors(
    prices: DataFrame, window: DateWindow = REPORT_WINDOW
) -> DataFrame:
    """Decompose monthly category mean prices into trend and seasonality by ratio to moving average.

    `trend` is a centred 13-month moving average with half weight on the two outer months. A
    category's factors average 1, and are null unless all twelve calendar months have one.
    """
    price = col("avg_price")
    outer_window = month_range_window(CATEGORY_KEY, -6, 6)
    inner_window = month_range_window(CATEGORY_KEY, -5, 5)
    trend = (F.sum(price).over(outer_window) + F.sum(price).over(inner_window)) / 24
    season_window = Window.partitionBy("category_id", F.month("month"))
    category_window = Window.partitionBy("category_id")
    deduplicated_factor = when(
        col("month") == col("first_of_season"), col("raw_factor")
    )
    factor = when(
        count(deduplicated_factor).over(category_window) == 12,
        col("raw_factor") / avg(deduplicated_factor).over(category_window),
    )
    return (
        compute_monthly_means(prices, CATEGORY_KEY, window)
        .withColumnRenamed("price", "avg_price")
        .withColumn("trend", when(count("*").over(outer_window) == 13, trend))
        .withColumns(
            {
                "raw_factor": avg(price / col("trend")).over(season_window),
                "first_of_season": F.min("month").over(season_window),
            }
        )
        .select(
            "category_id",
            "month",
            "avg_price",
            "trend",
            factor.alias("seasonal_factor"),
        )
        .withColumn("adjusted_price", price / col("seasonal_factor"))
    )
