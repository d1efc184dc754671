"""Like-for-like price levels across shops and pack sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    expr,
    isnull,
    log,
    struct,
    try_divide,
)

from basketline.config import REPORT_WINDOW, DateWindow
from basketline.functions.numeric import geometric_mean, is_positive
from basketline.functions.text import parse_pack_size, extract_pack_text
from basketline.operators.cleaning import clean_prices, has_shop
from basketline.operators.observations import (
    ITEM_KEY,
    get_prices_with_month,
    compute_monthly_means,
)


def compute_shop_price_levels(
    feed: DataFrame, window: DateWindow = REPORT_WINDOW
) -> DataFrame:
    """Compute monthly shop price levels, where 100 is what other shops charge for the same products.

    Only products also priced by another shop that month are included, each once, so selling a more
    expensive assortment does not by itself raise a shop's level.
    """
    log_price = log("price")
    product_month_window = Window.partitionBy("product_id", "month")
    competitor_count = count("*").over(product_month_window) - 1
    competitor_log_mean = try_divide(
        F.sum(log_price).over(product_month_window) - log_price, competitor_count
    )
    prices = clean_prices(feed.filter(has_shop()), keep=["shop"])
    return (
        compute_monthly_means(prices, ["product_id", "shop"], window)
        .withColumn("ratio", exp(log_price - competitor_log_mean))
        .dropna(subset="ratio")
        .groupBy("shop", "month")
        .agg(
            count("*").alias("compared_products"),
            (100 * geometric_mean("ratio")).alias("price_level"),
        )
    )


def compute_unit_prices(
    prices: DataFrame, products: DataFrame, window: DateWindow = REPORT_WINDOW
) -> DataFrame:
    """Compute each category's monthly geometric mean price per `pack_unit` to capture shrinkflation.

    Each price is divided by the pack size parsed from that row's name, so a size change under the
    same id shows up in the month it occurs. Names without a size fall back to the catalog size, or
    the mean if there are several. Prices with neither are dropped.
    """
    catalog_sizes = (
        products.filter(is_positive(col("pack_size")) & col("pack_unit").isNotNull())
        .groupBy(col("product_id").alias("listed_id"), "pack_unit")
        .agg(expr("avg(DISTINCT pack_size)").alias("pack_size"))
        .select("listed_id", struct("pack_size", "pack_unit").alias("listed"))
    )
    unit_price_sum = col("total") / col("pack.pack_size")
    return (
        get_prices_with_month(prices, ITEM_KEY, window)
        .groupBy(*ITEM_KEY, "month", extract_pack_text(col("name")).alias("amount"))
        .agg(F.sum("price").alias("total"), count("*").alias("rows"))
        .withColumn("stated", parse_pack_size(col("amount")))
        .join(
            catalog_sizes,
            (col("product_id") == col("listed_id")) & isnull("stated"),
            "left",
        )
        .withColumn("pack", coalesce("stated", "listed"))
        .dropna(subset="pack")
        .groupBy(*ITEM_KEY, "month", "pack.pack_unit")
        .agg((F.sum(unit_price_sum) / F.sum("rows")).alias("unit_price"))
        .groupBy("category_id", "month", "pack_unit")
        .agg(
            count("*").alias("item_count"),
            geometric_mean("unit_price").alias("unit_price"),
        )
    )
