"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.llm.brute_force import Documents
from tests.support import table

# Column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score digest rank own best place identity loser origin plan turn key tokens epoch to copies "
    "kept keep_id spans n_tokens set label quality lookup_salt"
).split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


EDGE_CASE_ROWS: Documents = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c"),
    (904, "one"),
    (905, "ONE\n"),
    (906, "no break wide\x1cspace\x85 É 🙂 \x00 中文 it's"),
    (907, generate_text(907, 40)),
    (907, generate_text(907, 40)),
    (907, generate_text(908, 40)),
    (None, generate_text(907, 40)),
    (None, generate_text(909, 40)),
    (None, None),
    (-5, generate_text(910, 30_000)),
    (2**62, "again " * 300),
    (911, "x" * 50_000),
]


def create_documents_df(spark: SparkSession, rows: Documents) -> DataFrame:
    return add_conflicting_columns(
        table(spark, {"doc_id": "bigint", "text": "string"}, rows)
    )


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def collect_documents(docs: DataFrame) -> Documents:
    return [tuple(row) for row in docs.select("doc_id", "text").collect()]


def assert_columns_untouched(result: DataFrame, docs: DataFrame) -> None:
    assert result.dtypes == docs.dtypes
    assert result.select(*CONFLICTING_COLUMNS).distinct().collect() == docs.select(
        *CONFLICTING_COLUMNS
    ).head(1)
