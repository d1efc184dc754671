"""Audits of basket weights and price coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from basketline.config import DEFAULT_CONFIG, IndexConfig
from basketline.functions.numeric import finite_or_null
from basketline.functions.periods import days_in
from basketline.operators.index import leaf_weights, get_positive_weights
from basketline.operators.observations import CATEGORY_KEY, filter_valid_prices

BALANCE_TOLERANCE = 1e-6


def audit_weights(categories: DataFrame) -> DataFrame:
    """Report duplicate, missing and negative weights per category.

    `balanced` indicates whether the child weights sum to the category's own weight.
    """
    weight = col("weight")
    cleaned = categories.dropna(subset="category_id").withColumn(
        "weight", finite_or_null(weight)
    )
    category_stats = cleaned.groupBy("category_id").agg(
        count("*").alias("listings"),
        count_if(weight.isNull()).alias("missing_weights"),
        count_if(weight < 0).alias("negative_weights"),
        F.sum(weight).alias("weight"),
    )
    child_weights = cleaned.groupBy(col("parent_id").alias("category_id")).agg(
        F.sum(weight).alias("child_weight")
    )
    is_balanced = F.abs(weight - col("child_weight")) <= BALANCE_TOLERANCE
    return category_stats.join(child_weights, "category_id", "left").withColumn(
        "balanced", is_balanced
    )


def compute_daily_coverage(
    prices: DataFrame, categories: DataFrame, config: IndexConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute price coverage by category count and weight share for each report window day."""
    basket = get_positive_weights(leaf_weights(categories, config.level))
    basket_size = basket.agg(count("*")).scalar()
    basket_weight = basket.agg(F.sum("weight")).scalar()
    daily_coverage = (
        filter_valid_prices(prices, CATEGORY_KEY, config.report)
        .groupBy("date", "category_id")
        .count()
        .join(basket, "category_id")
        .groupBy("date")
        .agg(
            F.sum("count").alias("price_count"),
            count("*").alias("priced_categories"),
            F.sum("weight").alias("priced_weight"),
        )
    )
    calendar = prices.sparkSession.tvf.explode(days_in(config.report)).toDF("date")
    return (
        calendar.join(daily_coverage, "date", "left")
        .fillna(0)
        .select(
            "date",
            "price_count",
            "priced_categories",
            (basket_size - col("priced_categories")).alias("missing_categories"),
            try_divide("priced_weight", basket_weight).alias("weight_share"),
        )
    )
