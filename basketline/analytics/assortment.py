"""Assortment analytics: product churn, category history and relaunches under new ids."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    lit,
    nullif,
    row_number,
)

from basketline.config import REPORT_WINDOW, DateWindow
from basketline.functions.text import normalize_name
from basketline.operators.graph import connected_components
from basketline.operators.lookup import LookupTable
from basketline.operators.observations import (
    CATEGORY_KEY,
    ITEM_KEY,
    get_prices_with_month,
    fill_missing_months,
)
from basketline.sources.scratch import materialize


def compute_product_churn(
    prices: DataFrame, window: DateWindow = REPORT_WINDOW
) -> DataFrame:
    """Count active, entering, continuing, reentering and leaving products per category and month."""
    last_active = col("last_active")
    previous_month = add_months("month", -1)
    counts = (
        get_prices_with_month(prices, ITEM_KEY, window)
        .select(*ITEM_KEY, "month")
        .distinct()
        .withColumn(
            "last_active",
            lag("month").over(Window.partitionBy(*ITEM_KEY).orderBy("month")),
        )
        .groupBy("category_id", "month")
        .agg(
            count("*").alias("active"),
            count_if(last_active.isNull()).alias("entering"),
            count_if(last_active == previous_month).alias("continuing"),
            count_if(last_active < previous_month).alias("reentering"),
        )
    )
    previous_active = lag("active", default=0).over(
        Window.partitionBy(*CATEGORY_KEY).orderBy("month")
    )
    filled_counts = fill_missing_months(counts, CATEGORY_KEY, window).fillna(0)
    return filled_counts.withColumn("leaving", previous_active - col("continuing"))


def build_category_history(prices: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's category, with an exclusive `valid_to`.

    Each day uses the product's most frequent category that day, breaking ties by smallest id.
    """
    keys = ["product_id", "date", "category_id"]
    history_window = Window.partitionBy("product_id").orderBy(
        "date", desc("count"), "category_id"
    )

    def filter_changed_rows(df: DataFrame, column: str) -> DataFrame:
        changed = ~col(column).eqNullSafe(lag(column).over(history_window))
        return df.withColumn("changed", changed).filter("changed")

    return (
        prices.dropna(subset=keys)
        .groupBy(*keys)
        .count()
        .transform(filter_changed_rows, "date")
        .transform(filter_changed_rows, "category_id")
        .select(
            "product_id",
            row_number().over(history_window).alias("version"),
            "category_id",
            col("date").alias("valid_from"),
            lead("date").over(history_window).alias("valid_to"),
        )
    )


def group_relaunched_products(prices: DataFrame) -> DataFrame:
    """Group ids that refer to the same product, so its price series continues across relaunches.

    Two ids are linked if they ever had the same name in the same category, ignoring ASCII case and
    extra spaces. Each group is a connected component, identified by its smallest product id.
    """
    normalized_name = nullif(normalize_name(col("name")), lit(""))
    product_names = materialize(
        prices.dropna(subset="product_id")
        .select("product_id", "category_id", "name")
        .distinct()
        .withColumn("name", normalized_name)
    )

    # Link each product to one representative per name instead of generating all pairs.
    named_products = product_names.dropna()
    representatives = (
        named_products.groupBy("category_id", "name")
        .agg(
            F.min("product_id").alias("a"),
            F.max("product_id").alias("last"),
            count("*").alias("rows"),
        )
        .filter(col("a") != col("last"))
        .drop("last")
    )
    representative_lookup = LookupTable(
        representatives, ["category_id", "name"], row_count="rows"
    )
    edges = representative_lookup.join(
        named_products.withColumnRenamed("product_id", "b")
    )
    members = connected_components(edges).withColumnRenamed("node", "product_id")

    groups = members.groupBy("component").agg(
        F.min("product_id").alias("group_id"), count("*").alias("group_size")
    )
    group_lookup = LookupTable(
        groups.withColumn("rows", col("group_size")), ["component"], "rows"
    )
    return (
        product_names.select("product_id")
        .distinct()
        .join(group_lookup.join(members), "product_id", "left")
        .select(
            "product_id",
            coalesce("group_id", "product_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
