"""Product-level price dynamics: spells, gaps, promotions, and the frequency and size of changes."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    lag,
    lead,
    least,
    row_number,
    signum,
    struct,
    when,
)

from basketline.config import REPORT_WINDOW, DateWindow
from basketline.functions.numeric import percent_of
from basketline.functions.periods import previous_month_value, month_of
from basketline.operators.median import compute_median_bounds
from basketline.operators.observations import (
    ITEM_KEY,
    get_prices_with_month,
    compute_daily_min_prices,
)

# Ratios are rounded to this many decimals so that floating-point error does not affect comparisons.
RATIO_DECIMALS = 9


def _product_history_window(date_column: str = "date") -> WindowSpec:
    return Window.partitionBy("product_id").orderBy(date_column)


def compute_price_spells(prices: DataFrame) -> DataFrame:
    """Split each product's history into spells: runs of priced days with the same minimum price."""
    history_window = _product_history_window()
    # Only the first and last day of a spell are needed. They become adjacent rows once the days
    # between them are filtered out.
    boundaries = (
        compute_daily_min_prices(prices)
        .withColumns(
            {
                "day_number": row_number().over(history_window).cast("bigint"),
                "previous_price": lag("price").over(history_window),
                "next_date": lead("date").over(history_window),
                "ends": ~col("price").eqNullSafe(lead("price").over(history_window)),
            }
        )
        .withColumn("starts", ~col("price").eqNullSafe(col("previous_price")))
        .filter(col("starts") | col("ends"))
    )
    day = struct("date", "day_number", "next_date")
    return (
        boundaries.withColumn(
            "last", when(col("ends"), day).otherwise(lead(day).over(history_window))
        )
        .filter("starts")
        .select(
            "product_id",
            col("date").alias("first_date"),
            col("last.date").alias("last_date"),
            (col("last.day_number") - col("day_number") + 1).alias("priced_days"),
            "price",
            "previous_price",
            "last.next_date",
        )
    )


def find_temporary_discounts(
    prices: DataFrame, max_ratio: float = 0.9, max_days: int = 30
) -> DataFrame:
    """Find spells of up to `max_days` priced at no more than `max_ratio` of both adjacent spells."""
    history_window = _product_history_window()
    spells = (
        compute_daily_min_prices(prices)
        .withColumn("price_before", lag("price").over(history_window))
        .filter(col("price") != col("price_before"))
        .select(
            "product_id",
            col("date").alias("start_date"),
            lead("date").over(history_window).alias("recovery_date"),
            "price_before",
            col("price").alias("discount_price"),
            lead("price").over(history_window).alias("price_after"),
        )
    )
    return (
        spells.filter(datediff("recovery_date", "start_date") <= max_days)
        .withColumn(
            "price_ratio", col("discount_price") / least("price_before", "price_after")
        )
        .filter(F.round("price_ratio", RATIO_DECIMALS) <= max_ratio)
    )


def find_price_gaps(prices: DataFrame, min_days: int = 30) -> DataFrame:
    """Find gaps of at least `min_days` between a product's consecutive price observations."""
    history_window = _product_history_window()
    return (
        compute_daily_min_prices(prices)
        .withColumns(
            {
                "last_day": lag("date").over(history_window),
                "price_before": lag("price").over(history_window),
            }
        )
        .select(
            "product_id",
            date_add("last_day", 1).alias("gap_start"),
            date_sub("date", 1).alias("gap_end"),
            (datediff("date", "last_day") - 1).alias("gap_days"),
            "price_before",
            col("price").alias("price_after"),
        )
        .filter(col("gap_days") >= min_days)
    )


def compute_change_frequency(
    prices: DataFrame, window: DateWindow = REPORT_WINDOW
) -> DataFrame:
    """Compute the frequency and size of item price changes per category and month."""
    price = col("price")
    previous = col("previous")
    price_relative = percent_of(price, previous)
    return (
        compute_daily_min_prices(prices, ITEM_KEY, window)
        .withColumn(
            "previous", lag(price).over(Window.partitionBy(*ITEM_KEY).orderBy("date"))
        )
        .dropna(subset="previous")
        .groupBy("category_id", month_of("date").alias("month"))
        .agg(
            count("*").alias("comparisons"),
            count_if(price > previous).alias("rises"),
            count_if(price < previous).alias("falls"),
            (count_if(price != previous) / count("*")).alias("change_share"),
            avg(when(price > previous, price_relative)).alias("mean_rise"),
            avg(when(price < previous, price_relative)).alias("mean_fall"),
        )
    )


def top_movers(
    prices: DataFrame, window: DateWindow = REPORT_WINDOW, places: int = 3
) -> DataFrame:
    """Return each category's products with the largest monthly rises and falls in median price."""
    ratio = col("price_ratio")
    largest_change_first = F.round(ratio, RATIO_DECIMALS) * signum(1 - ratio)
    rank_window = Window.partitionBy("category_id", "month", "direction")
    # Spark also applies the row_number limit before the shuffle, so large categories cause no skew.
    return (
        compute_median_bounds(
            get_prices_with_month(prices, ITEM_KEY, window),
            [*ITEM_KEY, "month"],
            "price",
        )
        .withColumnRenamed("lower", "price")
        .withColumn("previous_price", previous_month_value("price", ITEM_KEY))
        .withColumn("price_ratio", col("price") / col("previous_price"))
        .filter(ratio != 1)
        .withColumn("direction", when(ratio > 1, "up").otherwise("down"))
        .withColumn(
            "place",
            row_number().over(rank_window.orderBy(largest_change_first, "product_id")),
        )
        .filter(col("place") <= places)
        .select(
            "category_id",
            "month",
            "direction",
            "place",
            "product_id",
            "previous_price",
            "price",
            "price_ratio",
        )
    )
