"""Referential integrity checks and outlier detection for stored prices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from basketline.config import BASKET_LEVEL
from basketline.operators.lookup import LookupTable
from basketline.operators.median import compute_median_bounds
from basketline.operators.observations import (
    CATEGORY_KEY,
    PRODUCT_KEY,
    filter_valid_prices,
)


def find_broken_references(
    prices: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    level: str = BASKET_LEVEL,
) -> DataFrame:
    """Find (product, category) pairs in `prices` that do not match the catalog or category tree.

    `product_status` is `ok`, `other_category` (listed under a different category) or `unknown`.
    `category_status` is `ok`, `other_level` (not at the basket's hierarchy level) or `unknown`.
    `price_rows` is the number of affected rows.
    """
    join_keys = ["product_id", "category_id"]
    price_counts = (
        prices.dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(count("*").alias("price_rows"))
    )
    catalog_pairs = products.select(
        *join_keys, lit("ok").alias("pair_status")
    ).distinct()
    catalog_ids = products.select(
        "product_id", lit("other_category").alias("id_status")
    ).distinct()
    is_at_level = bool_or(col("hierarchy") == level)
    level_statuses = categories.groupBy("category_id").agg(
        when(is_at_level, "ok").otherwise("other_level").alias("level_status")
    )
    unknown = lit("unknown")
    return (
        LookupTable(level_statuses, CATEGORY_KEY)
        .join(price_counts.join(catalog_pairs, join_keys, "left"), "left")
        .filter(col("pair_status").isNull() | ~col("level_status").eqNullSafe("ok"))
        .join(catalog_ids, "product_id", "left")
        .select(
            *join_keys,
            coalesce("pair_status", "id_status", unknown).alias("product_status"),
            coalesce("level_status", unknown).alias("category_status"),
            "price_rows",
        )
    )


def build_median_price_lookup(prices: DataFrame, min_rows: int = 1) -> LookupTable:
    """Build a lookup of each product's `usual_price`, the lower median of its valid prices.

    Products with fewer than `min_rows` valid prices are excluded.
    """
    median_bounds = compute_median_bounds(
        filter_valid_prices(prices, PRODUCT_KEY), PRODUCT_KEY, "price"
    )
    medians = median_bounds.filter(col("value_count") >= min_rows)
    medians = medians.select(
        "product_id", col("lower").alias("usual_price"), "value_count"
    )
    return LookupTable(medians, PRODUCT_KEY, row_count="value_count")


def find_deviations_from_median(
    prices: DataFrame, median_lookup: LookupTable, factor: float
) -> DataFrame:
    """Return rows priced more than `factor` times above or below the median, with a `direction`."""
    price = col("price")
    median_price = col("usual_price")
    is_high = price > median_price * factor
    is_low = price < median_price / factor
    direction = when(is_high, "high").when(is_low, "low")
    return (
        median_lookup.join(prices)
        .withColumn("direction", direction)
        .dropna(subset="direction")
    )


def find_outliers(prices: DataFrame, factor: float = 4, min_rows: int = 5) -> DataFrame:
    """Find stored prices far from their product's median, such as decimal point errors."""
    outliers = find_deviations_from_median(
        filter_valid_prices(prices, PRODUCT_KEY),
        build_median_price_lookup(prices, min_rows),
        factor,
    )
    median_price = col("usual_price").alias("median_price")
    return outliers.select(
        "product_id", "category_id", "date", "price", median_price, "direction"
    )
