"""Category hierarchy traversal and price indexes for its subtrees."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
)

from basketline.config import DEFAULT_CONFIG, DIVISION_LEVEL, IndexConfig
from basketline.operators import index
from basketline.operators.graph import shortest_paths


def find_ancestors(categories: DataFrame) -> DataFrame:
    """Return the transitive closure: one row per category and `ancestor_id`, with its `distance`.

    Edges to parents missing from `categories` are ignored. `in_cycle` flags pairs that are each
    other's ancestors.
    """
    known_ids = categories.select(col("category_id").alias("target"))
    edges = categories.select("category_id", "parent_id").toDF("source", "target")
    pair_window = Window.partitionBy(
        least("source", "target"), greatest("source", "target")
    )
    return shortest_paths(edges.join(known_ids, "target", "left_semi")).select(
        col("source").alias("category_id"),
        col("target").alias("ancestor_id"),
        "distance",
        (count("*").over(pair_window) == 2).alias("in_cycle"),
    )


def compute_group_indexes(
    prices: DataFrame, categories: DataFrame, config: IndexConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute a monthly index for each `group_id` from its descendant basket categories."""
    members = find_ancestors(categories).select(
        "category_id", col("ancestor_id").alias("group_id")
    )
    weights = index.get_basket_weights(categories, config.level).join(
        members, "category_id"
    )
    return _compute_index_per_basket(prices, weights, "group_id", config)


def compute_indexes_excluding_divisions(
    prices: DataFrame,
    categories: DataFrame,
    config: IndexConfig = DEFAULT_CONFIG,
    division_level: str = DIVISION_LEVEL,
) -> DataFrame:
    """Compute monthly core indexes, each excluding one top-level division (`excluded_id`).

    Each series is aggregated from its own categories. Subtracting a division from the headline
    index would let an outlier in that division introduce rounding error into the series that
    excludes it. Only the weights are replicated per division, never the prices.
    """
    divisions = categories.filter(col("hierarchy") == division_level)
    ancestor_ids = collect_set("ancestor_id").alias("own")
    ancestors = find_ancestors(categories).groupBy("category_id").agg(ancestor_ids)
    other_divisions = array_except("divisions", coalesce("own", array()))
    weights = (
        index.get_basket_weights(categories, config.level)
        .join(ancestors, "category_id", "left")
        .withColumn("divisions", divisions.agg(collect_set("category_id")).scalar())
        .withColumn("excluded_id", explode(other_divisions))
    )
    return _compute_index_per_basket(prices, weights, "excluded_id", config)


def _compute_index_per_basket(
    prices: DataFrame, weights: DataFrame, basket_col: str, config: IndexConfig
) -> DataFrame:
    relatives = index.compute_price_relatives(
        index.aggregate_prices(prices, "month", config)
    )
    return index.to_published_series(
        index.build_series_from_relatives(relatives, weights, [basket_col]), "month"
    )
