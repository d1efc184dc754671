"""Suggest a replacement for each discontinued product based on name similarity."""

from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    count,
    count_if,
    date_add,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
    substr,
    unix_date,
    xxhash64,
)

from basketline.config import REPORT_WINDOW, DateWindow
from basketline.functions.text import normalize_name
from basketline.operators.lookup import LookupTable
from basketline.operators.observations import (
    CATEGORY_KEY,
    ITEM_KEY,
    filter_valid_prices,
)
from basketline.sources.scratch import materialize

PRODUCTS_PER_BLOCK = 20_000


def find_replacements(
    prices: DataFrame,
    window: DateWindow = REPORT_WINDOW,
    absent_days: int = 90,
    on_sale_after_days: int = 30,
    min_similarity: float = 0.4,
) -> DataFrame:
    """Find the best match for each product with no price in the window's last `absent_days`.

    Candidates must be in the same category, and their price history must span the date
    `on_sale_after_days` after the product's last price. `similarity` is the Jaccard index of the
    names' character bigrams, with ties broken by the smaller id. The search is exact: within a
    category, each block of discontinued products is compared with each block of candidates using
    an inverted index.
    """
    products = _get_latest_listings(prices, window)
    is_discontinued = col("last_date") <= window.end - timedelta(days=absent_days)
    block_counts = products.groupBy(*CATEGORY_KEY).agg(
        ceil(count_if(is_discontinued) / PRODUCTS_PER_BLOCK).alias("leaver_block"),
        ceil(count("*") / PRODUCTS_PER_BLOCK).alias("candidate_block"),
        count("*").alias("rows"),
    )
    block_lookup = LookupTable(
        block_counts.filter(col("leaver_block") > 0), CATEGORY_KEY, "rows"
    )

    def group_by_block_pair(
        df: DataFrame, hash_col: str, replicate_col: str
    ) -> GroupedData:
        """Hash each row into a block and replicate it for every block on the other side."""
        bucketed = block_lookup.join(df).withColumn(
            hash_col, pmod(xxhash64("product_id"), col(hash_col))
        )
        replicated = bucketed.withColumn(
            replicate_col, explode(sequence(lit(0), col(replicate_col) - 1))
        )
        # Both sides share a lineage, so re-alias the columns to avoid ambiguous references.
        return replicated.toDF(*replicated.columns).groupBy(
            *CATEGORY_KEY, "leaver_block", "candidate_block"
        )

    needed_on = date_add("last_date", on_sale_after_days)
    discontinued = products.filter(is_discontinued).withColumn("needed_on", needed_on)
    block_matches = (
        group_by_block_pair(discontinued, "leaver_block", "candidate_block")
        .cogroup(group_by_block_pair(products, "candidate_block", "leaver_block"))
        .applyInArrow(
            _find_best_matches_in_block,
            "product_id string, replacement_id string, similarity double",
        )
    )
    best_match = F.min(
        struct(-col("similarity"), "replacement_id", "similarity")
    ).alias("best")
    qualifying_matches = block_matches.filter(col("similarity") >= min_similarity)
    best_matches = qualifying_matches.groupBy("product_id").agg(best_match)
    return discontinued.join(best_matches, "product_id", "left").select(
        "product_id",
        "category_id",
        "last_date",
        "best.replacement_id",
        "best.similarity",
    )


def _get_latest_listings(prices: DataFrame, window: DateWindow) -> DataFrame:
    """Return each product's date range, latest category and the bigrams of its latest name."""
    latest = F.min(struct(-unix_date("date"), "category_id", "name")).alias("latest")
    products = (
        filter_valid_prices(prices, [*ITEM_KEY, "name"], window)
        .groupBy("product_id")
        .agg(
            F.min("date").alias("first_date"), F.max("date").alias("last_date"), latest
        )
    )
    bigrams = _extract_character_bigrams(normalize_name(col("latest.name"))).alias(
        "pairs"
    )
    return materialize(
        products.select(
            "product_id", "latest.category_id", "first_date", "last_date", bigrams
        )
    )


def _extract_character_bigrams(name: Column) -> Column:
    """Extract distinct bigrams, in separate even and odd passes as regex matches cannot overlap."""
    pattern = lit("(?s)(..)")
    return array_union(
        *(regexp_extract_all(substr(name, lit(start)), pattern) for start in (1, 2))
    )


def _find_best_matches_in_block(
    discontinued: pa.Table, candidates: pa.Table
) -> pa.Table:
    candidates = candidates.sort_by("product_id")
    candidate_bigrams = candidates["pairs"].combine_chunks()
    encoded = candidate_bigrams.flatten().dictionary_encode()
    bigram_ids = encoded.indices.to_numpy()
    rows_by_bigram = pc.list_parent_indices(candidate_bigrams).to_numpy()[
        np.argsort(bigram_ids)
    ]
    postings = np.split(rows_by_bigram, np.bincount(bigram_ids).cumsum())
    inverted_index = dict(zip(encoded.dictionary.to_pylist(), postings))
    sizes = candidate_bigrams.value_lengths().to_numpy()
    first_dates, last_dates = (
        candidates[name].to_numpy() for name in ("first_date", "last_date")
    )

    matches = []
    target_dates = discontinued["needed_on"].to_numpy()
    for row_index, (bigrams, day) in enumerate(
        zip(discontinued["pairs"].to_pylist(), target_dates)
    ):
        if hits := [
            inverted_index[bigram] for bigram in bigrams if bigram in inverted_index
        ]:
            overlap = np.bincount(np.concatenate(hits), minlength=len(sizes))
            similarity = (
                overlap
                / (len(bigrams) + sizes - overlap)
                * ((first_dates <= day) & (day <= last_dates))
            )
            if similarity.any():
                matches.append((row_index, similarity.argmax(), similarity.max()))
    row_indices, match_indices, similarity = np.array(matches).reshape(-1, 3).T
    return pa.table(
        {
            "product_id": discontinued["product_id"].take(row_indices.astype(int)),
            "replacement_id": candidates["product_id"].take(match_indices.astype(int)),
            "similarity": similarity,
        }
    )
