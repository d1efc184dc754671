"""Pipeline that converts raw documents into a tokenized training mix.

Each stage consumes the output of the previous one. All stages except the last preserve the input
schema, including any extra columns. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from basketline.llm.bpe import BytePairCodec
from basketline.llm.exact_dedup import drop_exact_duplicates
from basketline.llm.jaccard import JaccardJoin
from basketline.llm.language import train_identifier
from basketline.llm.mixing import TemperatureMix
from basketline.llm.queries import read_table
from basketline.session import build_session
from basketline.sources.scratch import materialize, release


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in one of the languages found in the `lang` column.

    Rows whose text is null or has no letters are dropped. Rows with a null `lang` are classified
    as usual, but if every `lang` is null there are no training labels and all rows are dropped.
    """
    return train_identifier(docs).keep_identified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, then the lowest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, ordering null ids last."""
    return JaccardJoin().drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total size.

    Null is treated as a source of its own.
    """
    return TemperatureMix().resample(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids` and `decoded_sha256` (a hash of the decoded bytes) per row.

    Duplicate rows are preserved. Null text yields no token ids and the hash of an empty string.
    """
    codec = BytePairCodec.load()
    return codec.encode(docs).withColumn(
        "decoded_sha256", sha2(codec.decode("token_ids"), 256)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing the output of each stage."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        result = materialize(stage(spark, docs, sf_dir))
        release(docs)
        docs = result
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into a tokenized training mix."
    )
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
