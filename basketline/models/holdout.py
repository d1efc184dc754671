"""Deterministic train/test splitting of products."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile, pmod, when, xxhash64

TRAIN, TEST = "train", "test"

_NUM_BUCKETS = 4096


def build_train_test_split(products: DataFrame, test_fraction: float = 0.2) -> Column:
    """Return a column that labels `test_fraction` of the products `test` and the rest `train`.

    Products are bucketed by a hash of the ID alone. The threshold is a percentile of the observed
    buckets rather than a constant, so the fraction also holds for small catalogs.
    """
    bucket = pmod(xxhash64("product_id"), lit(_NUM_BUCKETS))
    threshold = products.agg(percentile(bucket, test_fraction)).first()[0]
    return when(bucket < lit(threshold), TEST).otherwise(TRAIN)
