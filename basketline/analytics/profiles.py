"""Profiling of the data behind category mean prices, using bounded-size sketches and samples."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    create_map,
    explode,
    inline,
    least,
    lit,
    percentile_approx,
    row_number,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    xxhash64,
)

from basketline.config import REPORT_WINDOW, DateWindow
from basketline.operators.observations import (
    CATEGORY_KEY,
    ITEM_KEY,
    get_prices_with_month,
    filter_valid_prices,
)
from basketline.sources.batch_store import BatchStore

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

_SKETCH_SCHEMA = {
    "category_id": "string",
    "month": "date",
    "price_count": "bigint",
    "sketch": "binary",
}


def compute_price_quantiles(
    prices: DataFrame, window: DateWindow = REPORT_WINDOW, rank_error: float = 0.002
) -> DataFrame:
    """Estimate the p10, p50 and p90 prices per category and month, each within `rank_error`."""
    estimates = percentile_approx(
        "price", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        get_prices_with_month(prices, CATEGORY_KEY, window)
        .groupBy("category_id", "month")
        .agg(
            count("*").alias("price_count"),
            *(
                estimates[position].alias(name)
                for position, name in enumerate(QUANTILES)
            ),
        )
    )


class ProductSketches:
    """Persisted theta sketches of the distinct products priced in each category and month.

    A theta sketch keeps the 2**`LOG_SIZE` smallest hashes (at most 64 KB). It is exact below that
    many products and has about 1% error above. Unlike a HyperLogLog estimate, it depends only on
    the set of products, not on the order or number of their rows.
    """

    LOG_SIZE = 13

    def __init__(
        self, spark: SparkSession, root: str, window: DateWindow = REPORT_WINDOW
    ) -> None:
        self._store = BatchStore(spark, root, {"sketches": _SKETCH_SCHEMA})
        self._window = window

    def add(self, batch_id: str, prices: DataFrame) -> None:
        """Build and store sketches for a batch of prices, skipping batches already added."""
        if self._store.has(batch_id):
            return
        # Hash the ids first, because theta sketches ignore empty strings.
        sketch = theta_sketch_agg(xxhash64("product_id"), self.LOG_SIZE).alias("sketch")
        sketches = (
            get_prices_with_month(prices, ITEM_KEY, self._window)
            .groupBy("category_id", "month")
            .agg(count("*").alias("price_count"), sketch)
        )
        with self._store.new_batch(batch_id) as batch:
            self._store.write(batch, "sketches", sketches)

    def estimates(self) -> DataFrame:
        """Estimate distinct product counts by `month`, `year` and `all` from the stored sketches."""
        periods = create_map(
            *(lit("month"), "month"),
            *(lit("year"), trunc("month", "year")),
            *(lit("all"), lit(self._window.start)),
        )
        product_estimate = theta_sketch_estimate(
            theta_union_agg("sketch", self.LOG_SIZE)
        )
        return (
            self._store.read("sketches")
            .select("*", explode(periods).alias("granularity", "time_period"))
            .groupBy("category_id", "granularity", "time_period")
            .agg(
                F.sum("price_count").alias("price_count"),
                product_estimate.alias("product_estimate"),
            )
        )


def find_dominant_products(
    prices: DataFrame, window: DateWindow = REPORT_WINDOW, min_share: float = 0.02
) -> DataFrame:
    """Find products that dominate a category's mean by having at least `min_share` of its rows.

    Shuffles one frequent-items sketch per category instead of a count per product. The error is
    well under a quarter of `min_share`, so no qualifying product is missed and none below half of
    `min_share` is returned.
    """
    top_products = call_function(
        "approx_top_k",
        col("product_id"),
        lit(round(2 / min_share)),
        lit(round(20 / min_share)),
    )
    return (
        filter_valid_prices(prices, ITEM_KEY, window)
        .groupBy("category_id")
        .agg(count("*").alias("category_rows"), top_products.alias("leaders"))
        .select("*", inline("leaders").alias("product_id", "row_estimate"))
        .filter(col("row_estimate") >= 0.75 * min_share * col("category_rows"))
        .select("category_id", "product_id", "category_rows", "row_estimate")
    )


def audit_sample(
    prices: DataFrame, window: DateWindow = REPORT_WINDOW, size: int = 20, seed: int = 1
) -> DataFrame:
    """Draw a reproducible random sample of `size` products per category for manual review.

    Products are ordered by a seeded hash, so each is equally likely to be selected regardless of
    its row count. `sampling_weight` is the number of products each sampled product represents.
    """
    items = filter_valid_prices(prices, ITEM_KEY, window).select(*ITEM_KEY).distinct()
    product_counts = items.groupBy("category_id").agg(
        count("*").alias("category_products")
    )
    sample_hash = xxhash64(lit(seed), *ITEM_KEY)
    sample_window = Window.partitionBy("category_id").orderBy(sample_hash, "product_id")
    weight = col("category_products") / least("category_products", lit(size))
    # Spark also applies the row_number limit before the shuffle, so large categories cause no skew.
    return (
        items.select(
            "category_id",
            row_number().over(sample_window).alias("draw_no"),
            "product_id",
        )
        .filter(col("draw_no") <= size)
        .join(product_counts, "category_id")
        .withColumn("sampling_weight", weight)
    )
