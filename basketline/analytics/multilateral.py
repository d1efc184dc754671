"""Multilateral price indexes, which compare all months at once to avoid chain drift.

Item data enters only through month-by-month matrices, which `reduce_items` sums in parallel. That
leaves a small linear algebra problem per category, over a few dozen months, which is solved exactly.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import log

from basketline.config import REPORT_WINDOW, DateWindow
from basketline.operators.observations import ITEM_KEY, compute_monthly_means
from basketline.operators.panel import ItemBlock, reduce_items


def geks_index(prices: DataFrame, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Compute each category's GEKS-Jevons index, with its first month as 100.

    Each month is compared with the first through every bridge month that shares items with both.
    The index is the geometric mean over those `bridge_months`, or null if there are none.
    """
    schema = "bridge_months bigint, geks_index double"
    log_prices = _compute_log_prices(prices, window)
    return reduce_items(
        log_prices,
        ["log_price"],
        window,
        _sum_matched_log_prices,
        _compute_geks,
        schema,
    )


def compute_rolling_geks_index(
    prices: DataFrame, window: DateWindow = REPORT_WINDOW, span: int = 13
) -> DataFrame:
    """Compute a rolling-window GEKS-Jevons index, so later months never revise published values.

    Each month's change from the category's previous priced month is measured through bridge months
    in the last `span` months and spliced on. Without `bridge_months`, the level is carried forward.
    """
    schema = "bridge_months bigint, geks_index double"
    log_prices = _compute_log_prices(prices, window)
    finalize = partial(_compute_spliced_geks, span=span)
    return reduce_items(
        log_prices, ["log_price"], window, _sum_matched_log_prices, finalize, schema
    )


def time_product_dummy_index(
    prices: DataFrame, window: DateWindow = REPORT_WINDOW
) -> DataFrame:
    """Compute each category's index from a least-squares fit of log price on item and month effects.

    The index is 100 in the first month, and null for months not connected to it by shared items.
    """
    schema = "item_count bigint, tpd_index double"
    log_prices = _compute_log_prices(prices, window)
    return reduce_items(
        log_prices,
        ["log_price"],
        window,
        _build_normal_equations,
        _solve_month_effects,
        schema,
    )


def _compute_log_prices(prices: DataFrame, window: DateWindow) -> DataFrame:
    return compute_monthly_means(prices, ITEM_KEY, window).withColumn(
        "log_price", log("price")
    )


def _sum_matched_log_prices(items: ItemBlock) -> np.ndarray:
    """For each month pair (a, b), count the items priced in both and sum their log prices in b."""
    return items.present.T @ np.stack([items.present, items.values["log_price"]])


def _compute_bilateral_indexes(
    totals: np.ndarray,
) -> tuple[np.ndarray, np.ma.MaskedArray]:
    """Return the priced months and the log Jevons index from month a to b, masked if no items match."""
    matched_counts, log_sums = totals
    log_jevons = (log_sums - log_sums.T) / np.ma.masked_equal(matched_counts, 0)
    return np.flatnonzero(matched_counts.diagonal()), log_jevons


def _compute_geks(totals: np.ndarray) -> dict[str, np.ndarray]:
    months, log_jevons = _compute_bilateral_indexes(totals)
    bridged_log_ratios = log_jevons[months[0], :, None] + log_jevons[:, months]
    return {
        "month": months,
        "bridge_months": bridged_log_ratios.count(axis=0),
        "geks_index": 100 * np.exp(bridged_log_ratios.mean(axis=0).filled(np.nan)),
    }


def _compute_spliced_geks(totals: np.ndarray, span: int) -> dict[str, np.ndarray]:
    months, log_jevons = _compute_bilateral_indexes(totals)
    bridge_lag = months[1:] - np.arange(len(log_jevons))[:, None]
    bridged_log_ratios = log_jevons[months[:-1]].T + log_jevons[:, months[1:]]
    bridged_log_ratios[(bridge_lag < 0) | (bridge_lag >= span)] = np.ma.masked
    return {
        "month": months,
        "bridge_months": np.append(0, bridged_log_ratios.count(axis=0)),
        "geks_index": 100
        * np.exp(np.append(0, bridged_log_ratios.mean(axis=0).filled(0)).cumsum()),
    }


def _build_normal_equations(items: ItemBlock) -> np.ndarray:
    """Stack the month coupling matrix, monthly item counts and right-hand side, in that row order.

    An item's least-squares effect is its mean residual, so item effects drop out of the equations.
    """
    present = items.present
    log_prices = items.values["log_price"]
    shares = present / present.sum(axis=1, keepdims=True)
    centred = log_prices - shares * log_prices.sum(axis=1, keepdims=True)
    return np.vstack([shares.T @ present, present.sum(axis=0), centred.sum(axis=0)])


def _solve_month_effects(totals: np.ndarray) -> dict[str, np.ndarray]:
    coupling = totals[:-2]
    item_counts = totals[-2]
    rhs = totals[-1]
    months = np.flatnonzero(item_counts)
    is_connected = np.linalg.matrix_power(coupling > 0, len(coupling))[months[0]]
    free_months = np.flatnonzero(is_connected)[1:]
    normal_matrix = (np.diag(item_counts) - coupling)[np.ix_(free_months, free_months)]
    effects = np.where(is_connected, 0.0, np.nan)
    effects[free_months] = np.linalg.solve(normal_matrix, rhs[free_months])
    return {
        "month": months,
        "item_count": item_counts[months].astype(np.int64),
        "tpd_index": 100 * np.exp(effects[months]),
    }
