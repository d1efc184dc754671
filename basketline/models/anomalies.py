"""Rank price anomalies for review and distinguish data entry errors from real price changes.

Each price is compared with its product's price level on the preceding and following observed days.
Typical change sizes and category seasonality are estimated from the history. An outlier is
classified by the first matching rule, and classes more likely to be errors carry a higher weight
in the score. Levels and changes are in log prices throughout.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_sort,
    coalesce,
    col,
    desc,
    exp,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    map_from_arrays,
    percentile,
    percentile_approx,
    rint,
    shiftright,
    size,
    try_divide,
    unix_date,
    when,
)

from basketline.functions.periods import month_of
from basketline.operators.lookup import LookupTable
from basketline.operators.observations import (
    CATEGORY_KEY,
    PRODUCT_KEY,
    filter_valid_prices,
)
from basketline.sources.scratch import materialize

# Weight applied to the deviation score for each kind of anomaly.
EXPLANATION_WEIGHTS = {
    "decimal_slip": 1.0,
    "spike": 0.8,
    "unconfirmed": 0.5,
    "price_change": 0.3,
    "promotion": 0.1,
    "seasonal": 0.1,
}
# Fallback category that pools the products with no category in the catalog.
UNLISTED = "unlisted"
PROMOTION_DAYS = 30
MAX_PLAUSIBLE_LOG_CHANGE = math.log(2.5)

_PRODUCT_DAY_KEYS = ["product_id", "day"]
# Day number for null dates, far outside the range of real dates.
_NULL_DATE_SENTINEL = -(1 << 30)
_SEASON_KEYS = ["category_id", "previous_month", "month"]
_MIN_TYPICAL_CHANGE = 0.02
_DECIMAL_SLIP_TOLERANCE = 0.2
_MIN_SEASONAL_CHANGES = 5


def score_anomalies(
    prices: DataFrame, products: DataFrame, threshold: float = 5
) -> DataFrame:
    """Return prices that deviate by at least `threshold` typical changes, highest `score` first.

    One row per product, day and price, with its `price_rows`, `expected_price` and `kind`:

        decimal_slip  off by roughly a power of ten
        promotion     a plausible price drop that soon reverts
        seasonal      the rest of the category changed similarly over the same months
        unconfirmed   there is no later price to compare with, or the date is null
        price_change  the product stays at the new price
        spike         none of the above

    A day's level is its median price, so a product with only one day uses that day as its baseline.
    Prices with a null date are compared with the product's median level.
    """

    def is_outlier(price_col: str) -> Column:
        return _deviation_score(log(price_col)) >= threshold

    # Keep days with a price change for estimation, and possible outlier days for scoring.
    max_deviation = greatest(
        *(F.abs(log(bound) - col("expected")) for bound in ("lowest", "highest"))
    )
    is_relevant = (col("level") != col("previous")) | (
        max_deviation / _MIN_TYPICAL_CHANGE >= threshold
    )
    day = coalesce(unix_date("date"), lit(_NULL_DATE_SENTINEL))
    valid_prices = filter_valid_prices(prices, PRODUCT_KEY).withColumn("day", day)
    daily_context = materialize(
        _build_daily_context(valid_prices, products).filter(is_relevant)
    )
    typical_changes, seasonal_changes = _estimate_typical_changes(daily_context)

    # Score individual prices only on days whose minimum or maximum price is an outlier.
    outlier_days = (
        typical_changes.join(daily_context, "left")
        .withColumn("normal_move", greatest("usual_move", lit(_MIN_TYPICAL_CHANGE)))
        .filter(is_outlier("lowest") | is_outlier("highest"))
    )
    outlier_lookup = LookupTable(
        seasonal_changes.join(outlier_days, "left"), _PRODUCT_DAY_KEYS, row_count="rows"
    )

    kind_weights = map_from_arrays(
        lit(list(EXPLANATION_WEIGHTS)), lit(list(EXPLANATION_WEIGHTS.values()))
    )
    return (
        outlier_lookup.join(valid_prices.select(*_PRODUCT_DAY_KEYS, "price"))
        .filter(is_outlier("price"))
        .withColumn("kind", _classify_anomaly(log("price")))
        .groupBy(
            "product_id",
            "category_id",
            "date",
            "price",
            exp("expected").alias("expected_price"),
            "kind",
            (_deviation_score(log("price")) * kind_weights[col("kind")]).alias("score"),
        )
        .agg(F.count("*").alias("price_rows"))
        .orderBy(desc("score"), "product_id", "date", "price")
    )


def _build_daily_context(valid_prices: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate to one row per product and day, with features from the surrounding price levels."""
    product_window = Window.partitionBy("product_id").orderBy("day")
    unbounded_window = product_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    dated_level = when(col("date").isNotNull(), col("level"))
    # Spark evaluates a window expression once per use, so project these as columns first.
    window_columns = {
        **{
            f"earlier_{offset}": lag(dated_level, offset).over(product_window)
            for offset in (1, 2, 3)
        },
        **{
            f"later_{offset}": lead("level", offset).over(product_window)
            for offset in (1, 2, 3)
        },
        "lately": F.max("level").over(product_window.rangeBetween(-PROMOTION_DAYS, -1)),
        "soon": F.max("level").over(product_window.rangeBetween(1, PROMOTION_DAYS)),
        "previous_month": lag("month").over(product_window),
        "usual": percentile_approx("level", 0.5).over(unbounded_window),
    }
    lags = [col(f"earlier_{offset}") for offset in (1, 2, 3)]
    leads = [col(f"later_{offset}") for offset in (1, 2, 3)]
    lag_median = _median_of_three(lags)
    lead_median = _median_of_three(leads)
    # The first days have too little history for a trailing median to be robust to a bad price, so
    # they use a centered median that includes the current day.
    centered_levels = array_sort(array_compact(array(*lags, "level", *leads)))
    expected = (
        when(col("date").isNull(), col("usual"))
        .when(
            lags[-1].isNull(),
            get(centered_levels, shiftright(size(centered_levels), 1)),
        )
        .otherwise(lag_median)
    )
    product_categories = products.groupBy("product_id").agg(
        F.min("category_id").alias("category_id")
    )
    return (
        valid_prices.groupBy(*_PRODUCT_DAY_KEYS, "date")
        .agg(
            log(percentile_approx("price", 0.5)).alias("level"),
            F.count("*").alias("rows"),
            F.min("price").alias("lowest"),
            F.max("price").alias("highest"),
        )
        .join(product_categories, "product_id", "left")
        .fillna({"category_id": UNLISTED})
        .withColumn("month", month_of("date"))
        .withColumns(window_columns)
        .select(
            *_PRODUCT_DAY_KEYS,
            *_SEASON_KEYS,
            "date",
            "rows",
            "level",
            "lowest",
            "highest",
            lags[0].alias("previous"),
            expected.alias("expected"),
            lead_median.alias("afterwards"),
            greatest("lately", *lags).alias("last_peak"),
            greatest("soon", *leads).alias("next_peak"),
        )
    )


def _median_of_three(levels: Sequence[Column]) -> Column:
    """Return the median of three columns, ignoring nulls; with two values, return the higher."""
    a, b, c = levels
    return greatest(least(a, b), least(greatest(a, b), c))


def _estimate_typical_changes(
    daily_context: DataFrame,
) -> tuple[LookupTable, LookupTable]:
    """Return lookups of each category's median absolute change and median change per month pair."""
    # Bin changes to whole percents so the input to the medians stays small at any data volume.
    change, count = col("change"), col("count")
    histogram = materialize(
        daily_context.withColumn(
            "change", rint(100 * (col("level") - col("previous"))) / 100
        )
        .filter((change != 0) & _is_plausible_change(change))
        .groupBy(*_SEASON_KEYS, "change")
        .count()
    )
    typical = histogram.groupBy(*CATEGORY_KEY).agg(
        percentile(F.abs(change), 0.5, count).alias("usual_move")
    )
    has_min_samples = F.sum(count) >= _MIN_SEASONAL_CHANGES
    seasonal = histogram.groupBy(*_SEASON_KEYS).agg(
        when(has_min_samples, percentile(change, 0.5, count)).alias("seasonal_move")
    )
    return LookupTable(typical, CATEGORY_KEY), LookupTable(
        seasonal.dropna(), _SEASON_KEYS
    )


def _is_plausible_change(change: Column) -> Column:
    """Check whether a change could be real. Fitting on larger ones would make errors look normal."""
    return F.abs(change) <= MAX_PLAUSIBLE_LOG_CHANGE


def _deviation_score(log_price: Column) -> Column:
    """Return the distance to the nearest baseline level, in units of the typical change.

    The baselines are the expected level and, where plausible, the previous level (an unchanged
    price) and the recent peak (a return to the regular price after a promotion).
    """

    def distance_to(baseline_col: str) -> Column:
        is_plausible = _is_plausible_change(col(baseline_col) - col("expected"))
        return when(is_plausible, F.abs(log_price - col(baseline_col)))

    return least(*map(distance_to, ["expected", "previous", "last_peak"])) / col(
        "normal_move"
    )


def _classify_anomaly(log_price: Column) -> Column:
    change = log_price - col("expected")
    lead_median = col("afterwards")
    log10_ratio = change / math.log(10)
    is_decimal_slip = (rint(log10_ratio) != 0) & (
        F.abs(log10_ratio - rint(log10_ratio)) <= _DECIMAL_SLIP_TOLERANCE
    )
    is_reverted = col("next_peak") > log_price - change / 2
    return (
        when(is_decimal_slip, "decimal_slip")
        .when(col("date").isNull(), "unconfirmed")
        .when((change < 0) & _is_plausible_change(change) & is_reverted, "promotion")
        .when(try_divide("seasonal_move", change) >= 0.5, "seasonal")
        .when(lead_median.isNull(), "unconfirmed")
        .when(F.abs(log_price - lead_median) < F.abs(change) / 2, "price_change")
        .otherwise("spike")
    )
