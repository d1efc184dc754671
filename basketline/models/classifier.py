"""Predict a product's category from the tokens in its name."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    inline_outer,
    lit,
    sqrt,
    struct,
    when,
)

from basketline.functions.numeric import single_value_or_null
from basketline.functions.text import tokenize_name
from basketline.models.holdout import TRAIN, build_train_test_split
from basketline.operators.lookup import LookupTable
from basketline.sources.batch_store import BatchStore
from basketline.sources.scratch import materialize

UNLABELLED = "unlabelled"

# Token appended to every name to count products per category and provide the default prediction.
_BIAS_TOKEN = ""
# Votes are scaled to integers so that their sum does not depend on aggregation order.
_VOTE_SCALE = 1e9
_TABLE_SCHEMAS = {
    "votes": {"word": "string", "category_id": "string", "vote": "bigint"}
}


@dataclass(frozen=True)
class NameClassifier:
    """Weighted voting classifier: each token votes for its observed categories and the top total wins.

    A vote's weight grows with precision (the category's share of the products with the token) and
    more slowly with recall (the share of the category's products with the token). The model is a
    DataFrame of votes, so neither training nor scoring needs the vocabulary to fit on one machine.
    """

    votes: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> "NameClassifier":
        """Fit the classifier on rows of `name` and `category_id`."""
        tokens = examples.select(_explode_name_tokens(), "category_id")
        token_counts = materialize(tokens.groupBy("word", "category_id").count())
        category_sizes = token_counts.filter(col("word") == _BIAS_TOKEN)
        # Smooth by adding one to the denominator, which down-weights rare tokens.
        precision = col("count") / (F.sum("count").over(Window.partitionBy("word")) + 1)
        recall = col("count") / col("size")
        vote = ceil(_VOTE_SCALE * col("precision") ** 2 * sqrt(recall))
        token_stats = token_counts.filter(col("word") != _BIAS_TOKEN).withColumn(
            "precision", precision
        )
        size_lookup = LookupTable(
            category_sizes.selectExpr("category_id", "count AS size"), ["category_id"]
        )
        votes = size_lookup.join(token_stats).select(
            "word", "category_id", vote.alias("vote")
        )
        majority_class = category_sizes.orderBy(desc("count"), "category_id").limit(1)
        return cls(
            votes.unionByName(
                majority_class.select("word", "category_id", lit(0).alias("vote"))
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NameClassifier":
        store = BatchStore(spark, path, _TABLE_SCHEMAS)
        if not store.batches():
            raise FileNotFoundError(f"no classifier is saved at {path}")
        return cls(store.read_latest("votes"))

    def save(self, path: str) -> None:
        """Save the model as the latest version at `path`."""
        store = BatchStore(self.votes.sparkSession, path, _TABLE_SCHEMAS)
        with store.new_batch() as version:
            store.write(version, "votes", self.votes)

    def predict(self, products: DataFrame) -> DataFrame:
        """Replace `name` with `predicted_category`. Rows must be distinct on the other columns."""
        keys = [column for column in products.columns if column != "name"]
        category_votes = collect_list(struct("category_id", "vote")).alias("ballot")
        vote_lookup = LookupTable(
            self.votes.groupBy("word").agg(category_votes), ["word"]
        )
        total_votes = coalesce(F.sum("vote"), lit(-1))
        top_category = F.min(struct(-col("total"), "candidate"))["candidate"]
        return (
            vote_lookup.join(products.select(*keys, _explode_name_tokens()), "left")
            .select(*keys, inline_outer("ballot").alias("candidate", "vote"))
            .groupBy(*keys, "candidate")
            .agg(total_votes.alias("total"))
            .groupBy(*keys)
            .agg(top_category.alias("predicted_category"))
        )


def classify_catalog(products: DataFrame, model_path: str) -> DataFrame:
    """Train on products with an unambiguous category, save the model, and score every product.

    20% of the labelled products are held out for evaluation, with `split` set to test.
    """
    catalog = materialize(
        products.dropna(subset="product_id")
        .groupBy("product_id")
        .agg(
            single_value_or_null("category_id").alias("known_category"),
            F.min("name").alias("name"),
        )
        .dropna(subset="name")
    )
    label = col("known_category")
    split = build_train_test_split(catalog.filter(label.isNotNull()))
    catalog = catalog.withColumn(
        "split", when(label.isNull(), UNLABELLED).otherwise(split)
    )

    examples = catalog.filter(col("split") == TRAIN).select(
        "name", label.alias("category_id")
    )
    NameClassifier.fit(examples).save(model_path)
    return NameClassifier.load(products.sparkSession, model_path).predict(catalog)


def _explode_name_tokens() -> Column:
    return explode(array_append(tokenize_name(col("name")), _BIAS_TOKEN)).alias("word")
