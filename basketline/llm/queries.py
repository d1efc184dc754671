"""Queries that run each corpus operator on a data folder's tables, all taking (spark, folder).

When an operator returns texts or tokens, its query reports their SHA-256 digest.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from basketline.llm.bpe import BytePairCodec
from basketline.llm.exact_dedup import find_duplicate_groups
from basketline.llm.frames import WHITESPACE_PATTERN
from basketline.llm.jaccard import JaccardJoin
from basketline.llm.language import train_identifier
from basketline.llm.masked_lm import train_language_model
from basketline.llm.mixing import DRAW_COLUMNS, TemperatureMix, token_count
from basketline.llm.neighbours import build_index
from basketline.llm.pii import train_tagger
from basketline.llm.pii_examples import generate_synthetic_examples
from basketline.llm.pii_rules import RULE_KINDS
from basketline.llm.quality import train_quality_model
from basketline.llm.substrings import remove_duplicate_substrings


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return find_duplicate_groups(read_table(spark, folder))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that repeat an earlier 20-word sequence, and hash the rest."""
    remaining_text = trim(regexp_replace("text", f"{WHITESPACE_PATTERN}+", " "))
    return remove_duplicate_substrings(read_table(spark, folder)).select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, folder)
    held_out = _in_fold(2, 4)
    predictions = train_identifier(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII in each document, returning counts and a digest of rule matches, and all spans."""
    docs = read_table(spark, folder)
    return (
        train_tagger(generate_synthetic_examples(docs))
        .find(docs)
        .select(
            "doc_id",
            *(
                _count_spans(kind, "rule_spans").alias(f"n_{kind}")
                for kind in RULE_KINDS
            ),
            sha2(_format_spans("rule_spans"), 256).alias("base_sha256"),
            _format_spans("spans").alias("spans"),
        )
    )


def lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's pseudo-log-likelihood and perplexity under a full-corpus model."""
    docs = read_table(spark, folder)
    scored = train_language_model(docs).score(docs)
    return scored.select("doc_id", "n_tokens", "log_likelihood", "perplexity")


def byte_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    codec = BytePairCodec.load()
    ids_string = array_join(col("token_ids").cast("array<string>"), " ")
    return codec.encode(read_table(spark, folder)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_string, 256).alias("ids_sha256"),
        sha2(codec.decode("token_ids"), 256).alias("decoded_sha256"),
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group (five-word shingles, Jaccard >= 0.75)."""
    return JaccardJoin().groups(read_table(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out a third of the labels."""
    docs = read_table(spark, folder)
    held_out = _in_fold(1, 3)
    model = train_quality_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per draw in a temperature-sampled mix with as many tokens as the corpus."""
    docs = read_table(spark, folder).withColumn("n_tokens", token_count())
    return (
        TemperatureMix()
        .draw(docs)
        .select("doc_id", "source", "n_tokens", *DRAW_COLUMNS)
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the ten nearest to each one whose id is divisible by 100."""
    vectors = read_table(spark, folder, "embeddings")
    return build_index(vectors).search(vectors.filter(col("vec_id") % 100 == 0))


def _count_spans(kind: str, spans_col: str) -> Column:
    return size(F.filter(spans_col, lambda span: span["kind"] == kind)).cast("long")


def _format_spans(spans_col: str) -> Column:
    formatted = transform(
        spans_col, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document's id hashes to `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
