"""Price-mix decomposition of changes in category mean prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import add_months, avg, col, count, lead, struct, when

from basketline.config import REPORT_WINDOW, DateWindow
from basketline.functions.numeric import percent_of, weighted_mean
from basketline.operators.observations import (
    CATEGORY_KEY,
    ITEM_KEY,
    get_prices_with_month,
)


def decompose_mean_changes(
    prices: DataFrame, window: DateWindow = REPORT_WINDOW
) -> DataFrame:
    """Decompose each category's month-on-month `total_change` into four multiplicative effects.

    They apply to the previous month's mean in order: products leaving (`exit_effect`), matched
    products changing price (`price_effect`) and row count (`mix_effect`), and products entering
    (`entry_effect`). 100 means no change. The effects are null if no product is in both months.
    """
    items = get_prices_with_month(prices, CATEGORY_KEY, window).groupBy(
        *ITEM_KEY, "month"
    )
    summary = struct(avg("price").alias("price"), count("*").alias("rows"))
    next_summary = when(
        col("product_id").isNotNull(), _next_month_value("own", ITEM_KEY)
    )
    items = items.agg(summary.alias("own")).withColumn("later", next_summary)
    current_stats = col("own")
    next_stats = col("later")
    # All intermediate means between two consecutive months are computed on the earlier month's rows.
    means = items.groupBy(*CATEGORY_KEY, "month").agg(
        count(next_stats).alias("matched_products"),
        weighted_mean(current_stats["price"], current_stats["rows"]).alias("old"),
        weighted_mean(
            current_stats["price"], when(next_stats.isNotNull(), current_stats["rows"])
        ).alias("staying"),
        weighted_mean(next_stats["price"], current_stats["rows"]).alias("repriced"),
        weighted_mean(next_stats["price"], next_stats["rows"]).alias("reweighted"),
    )
    return (
        means.withColumn("new", _next_month_value("old", CATEGORY_KEY))
        .dropna(subset="new")
        .select(
            *CATEGORY_KEY,
            add_months("month", 1).alias("month"),
            "matched_products",
            percent_of("new", "old").alias("total_change"),
            percent_of("staying", "old").alias("exit_effect"),
            percent_of("repriced", "staying").alias("price_effect"),
            percent_of("reweighted", "repriced").alias("mix_effect"),
            percent_of("new", "reweighted").alias("entry_effect"),
        )
    )


def _next_month_value(column: str, keys: tuple[str, ...]) -> Column:
    month_window = Window.partitionBy(*keys).orderBy("month")
    is_consecutive = lead("month").over(month_window) == add_months("month", 1)
    return when(is_consecutive, lead(column).over(month_window))
