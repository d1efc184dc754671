"""Data quality metrics for the shop feed, and reconciliation against stored prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    when,
)

from basketline.functions.periods import month_of
from basketline.operators.asof import join_nearest
from basketline.operators.cleaning import (
    clean_prices,
    is_valid_row,
    parse_prices,
    shop_or_unknown,
)
from basketline.operators.observations import (
    PRODUCT_KEY,
    compute_daily_min_prices,
    filter_valid_prices,
)


def build_scorecard(feed: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Summarize volume, replays, rejected lines and late arrivals by shop and receipt month.

    Lag is the number of days from a line's price date to its receipt. Replayed lines are
    deduplicated for every metric except `replays`.
    """
    lag_days = when(is_valid_row(), datediff(col("received_at").cast("date"), "date"))
    line_counts = (
        parse_prices(feed, keep=["line_id", "shop", "received_at"])
        .groupBy(
            "line_id",
            shop_or_unknown().alias("shop"),
            month_of("received_at").alias("month"),
            lag_days.alias("lag"),
        )
        .count()
    )
    return line_counts.groupBy("shop", "month").agg(
        count("*").alias("lines"),
        F.sum(col("count") - 1).alias("replays"),
        count_if(col("lag").isNull()).alias("rejected"),
        count_if(col("lag") > late_after_days).alias("late"),
        avg("lag").alias("mean_lag"),
        F.max("lag").alias("max_lag"),
    )


def reconcile(feed: DataFrame, prices: DataFrame) -> DataFrame:
    """Count feed-only, store-only, matching and mismatched (product, date) keys per month.

    A key matches when each of its prices appears in both sources, which avoids collecting the
    prices into sets to compare them.
    """
    key = ["product_id", "date"]
    feed_prices = clean_prices(feed).select(*key, "price", lit(True).alias("from_feed"))
    stored_prices = filter_valid_prices(prices, key).select(
        *key, "price", lit(False).alias("from_feed")
    )
    in_feed = col("in_feed")
    in_store = col("in_store")
    prices_match = col("agree")
    return (
        feed_prices.unionByName(stored_prices)
        .groupBy(*key, "price")
        .agg(
            bool_or("from_feed").alias("in_feed"),
            bool_or(~col("from_feed")).alias("in_store"),
        )
        .groupBy(*key)
        .agg(
            bool_and(in_feed & in_store).alias("agree"),
            bool_or(in_feed).alias("in_feed"),
            bool_or(in_store).alias("in_store"),
        )
        .groupBy(month_of("date").alias("month"))
        .agg(
            count_if(~in_store).alias("feed_only"),
            count_if(~in_feed).alias("store_only"),
            count_if(prices_match).alias("same_prices"),
            count_if(in_feed & in_store & ~prices_match).alias("different_prices"),
        )
    )


def join_nearest_stored_prices(feed: DataFrame, prices: DataFrame) -> DataFrame:
    """As-of join each feed (product, date) to its lowest stored price on the nearest date."""
    feed_keys = clean_prices(feed).select("product_id", "date").distinct()
    stored_prices = compute_daily_min_prices(prices).toDF(
        "product_id", "matched_date", "matched_price"
    )
    return join_nearest(
        feed_keys, stored_prices, "date", "matched_date", by=PRODUCT_KEY
    )
