"""Product price trends and category price forecasts."""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    collect_list,
    count,
    datediff,
    exp,
    lit,
    log,
    map_from_entries,
    pandas_udf,
    posexplode,
    regr_slope,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from basketline.config import DEFAULT_CONFIG, REPORT_WINDOW, DateWindow, IndexConfig
from basketline.functions.periods import month_number
from basketline.operators.index import get_basket_weights
from basketline.operators.observations import (
    CATEGORY_KEY,
    PRODUCT_KEY,
    get_prices_with_month,
    filter_valid_prices,
)

MIN_HISTORY_MONTHS = 12
# Monthly decay factor for the exponentially weighted level.
_MEMORY = 0.5
# Fraction of the historical trend to extrapolate; most of the trend reflects assortment changes.
_TREND_DAMPING = 0.25
# Ridge penalty that shrinks the seasonal component when few calendar months were observed.
_SEASON_PENALTY = 0.5


def fit_product_trends(
    prices: DataFrame, window: DateWindow = REPORT_WINDOW, min_days: int = 90
) -> DataFrame:
    """Fit a least-squares log price trend for each product whose prices span at least `min_days`.

    `yearly_index` is 100 for a flat trend. `fitted_price` is evaluated at the last observed date.
    """
    day = datediff("date", lit(window.start))
    log_price = log("price")
    slope = regr_slope(log_price, day)
    return (
        filter_valid_prices(prices, PRODUCT_KEY, window)
        .groupBy("product_id")
        .agg(
            count("*").alias("price_count"),
            (100 * exp(365 * slope)).alias("yearly_index"),
            exp(avg(log_price) + slope * (F.max(day) - avg(day))).alias("fitted_price"),
            (F.max(day) - F.min(day)).alias("days"),
        )
        .where(col("days") >= min_days)
        .drop("days")
    )


def forecast_category_prices(
    prices: DataFrame,
    categories: DataFrame,
    first_month: date,
    horizon: int = 6,
    config: IndexConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return each basket category's `forecast_price` for `horizon` months from `first_month`.

    The forecast uses only earlier prices; later ones are reported as `actual_price`. The model is a
    smoothed level with a damped trend and annual seasonality. It is fitted to mean log prices,
    which are far less sensitive to outliers than the arithmetic mean.
    """

    @pandas_udf("array<double>")
    def forecast(
        offsets: pd.Series, mean_logs: pd.Series, means: pd.Series
    ) -> pd.Series:
        return pd.Series(
            [_forecast(*series, horizon) for series in zip(offsets, mean_logs, means)]
        )

    origin = lit(first_month.replace(day=1))
    offset = col("offset")
    history = when(offset < 0, struct("offset", "mean_log", "mean"))
    return (
        get_prices_with_month(prices, CATEGORY_KEY, config.report)
        .groupBy(
            "category_id",
            (month_number("month") - month_number(origin)).alias("offset"),
        )
        .agg(avg(log("price")).alias("mean_log"), avg("price").alias("mean"))
        .groupBy("category_id")
        .agg(
            sort_array(collect_list(history)).alias("history"),
            map_from_entries(collect_list(struct("offset", "mean"))).alias("actual"),
        )
        .where(size("history") >= MIN_HISTORY_MONTHS)
        .join(get_basket_weights(categories, config.level), "category_id")
        .withColumn(
            "ahead", forecast("history.offset", "history.mean_log", "history.mean")
        )
        .select(
            "category_id",
            "actual",
            posexplode("ahead").alias("offset", "forecast_price"),
        )
        .select(
            "category_id",
            add_months(origin, offset).alias("month"),
            try_element_at("actual", offset).alias("actual_price"),
            "forecast_price",
        )
    )


def _forecast(
    offsets: np.ndarray, mean_logs: np.ndarray, means: np.ndarray, horizon: int
) -> np.ndarray:
    """Forecast mean prices at month offsets 0 to `horizon - 1` from history at negative offsets."""
    design = np.column_stack(
        [np.ones(len(offsets)), offsets, _seasonal_features(offsets)]
    )
    penalty = np.diag([0, 0, _SEASON_PENALTY, _SEASON_PENALTY])
    coefs = np.linalg.solve(design.T @ design + penalty, design.T @ mean_logs)

    # Shrink the seasonal coefficients according to their signal-to-noise ratio.
    signal = np.var(_seasonal_features(offsets) @ coefs[2:])
    noise = np.var(mean_logs - design @ coefs)
    seasonal_coefs = coefs[2:] * signal / (signal + noise + np.finfo(float).eps)

    def trend_and_season(t: np.ndarray) -> np.ndarray:
        return _TREND_DAMPING * coefs[1] * t + _seasonal_features(t) @ seasonal_coefs

    level = np.average(
        mean_logs - trend_and_season(offsets),
        weights=_MEMORY ** (offsets[-1] - offsets),
    )
    geometric_to_arithmetic = np.median((np.log(means) - mean_logs)[-12:])
    return np.exp(
        level + trend_and_season(np.arange(horizon)) + geometric_to_arithmetic
    )


def _seasonal_features(offsets: np.ndarray) -> np.ndarray:
    angle = 2 * np.pi * offsets / 12
    return np.column_stack([np.sin(angle), np.cos(angle)])
