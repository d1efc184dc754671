"""Price history aggregations shared by the downstream analyses.

Each uses partial aggregation and leaves at most one row per product or category per day or month.
Window partitions over the result are therefore bounded by the calendar, regardless of input skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    explode,
    map_from_entries,
    struct,
    try_element_at,
)

from basketline.config import DateWindow
from basketline.functions.numeric import is_positive, percent_of
from basketline.functions.periods import previous_year_value, month_of, months_in

PRODUCT_KEY = ("product_id",)
CATEGORY_KEY = ("category_id",)
# An item is a product within a category, so a product that changes category starts a new series.
ITEM_KEY = ("category_id", "product_id")


def filter_valid_prices(
    prices: DataFrame, required_columns: Sequence[str], window: DateWindow | None = None
) -> DataFrame:
    """Keep rows with a finite positive price and non-null required columns, in `window` if set."""
    is_valid = is_positive(col("price"))
    for name in required_columns:
        is_valid &= col(name).isNotNull()
    return prices.filter(is_valid & window.contains("date") if window else is_valid)


def get_prices_with_month(
    prices: DataFrame, keys: Sequence[str], window: DateWindow
) -> DataFrame:
    """Return the valid rows in the date window with a `month` column added."""
    return filter_valid_prices(prices, keys, window).withColumn(
        "month", month_of("date")
    )


def compute_daily_min_prices(
    prices: DataFrame,
    keys: Sequence[str] = PRODUCT_KEY,
    window: DateWindow | None = None,
) -> DataFrame:
    """Return the minimum valid `price` per key and `date`."""
    valid_df = filter_valid_prices(prices, [*keys, "date"], window)
    return valid_df.groupBy(*keys, "date").agg(F.min("price").alias("price"))


def compute_monthly_means(
    prices: DataFrame, keys: Sequence[str], window: DateWindow
) -> DataFrame:
    """Return the mean valid `price` per key and `month`."""
    return (
        get_prices_with_month(prices, keys, window)
        .groupBy(*keys, "month")
        .agg(avg("price").alias("price"))
    )


def compute_yoy_ratios(prices: DataFrame, window: DateWindow) -> DataFrame:
    """Return each category's monthly mean as a percentage (`ratio`) of its mean a year earlier."""
    ratio = percent_of("price", previous_year_value("price", CATEGORY_KEY))
    return (
        compute_monthly_means(prices, CATEGORY_KEY, window)
        .withColumn("ratio", ratio)
        .dropna(subset="ratio")
    )


def fill_missing_months(
    monthly_df: DataFrame, keys: Sequence[str], window: DateWindow
) -> DataFrame:
    """Return one row per key and `month` in the date window, with nulls for missing months."""
    value_struct = struct(
        *(name for name in monthly_df.columns if name not in (*keys, "month"))
    )
    return (
        monthly_df.groupBy(*keys)
        .agg(
            map_from_entries(collect_list(struct("month", value_struct))).alias(
                "by_month"
            )
        )
        .withColumn("month", explode(months_in(window)))
        .withColumn("values", try_element_at("by_month", col("month")))
        .select(*keys, "month", "values.*")
    )
