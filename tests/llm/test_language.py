import random

import pytest
from pyspark.sql.functions import avg, col, lit

from basketline.llm import queries
from basketline.llm.language import train_identifier
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    create_documents_df,
)
from tests.support import assert_same_rows, table

# Three synthetic languages.
SYLLABLES = {"aa": "ka lo mi na ta", "bb": "sch ung ei ber na", "cc": "да ни ко ва ст"}


def generate_language_text(language: str, num_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (generate_language_text(language, 500, 1), language) for language in SYLLABLES
    ]
    rows += [
        (None, "aa"),
        (generate_language_text("aa", 50), None),
        (generate_language_text("aa", 50), "und"),
    ]
    return train_identifier(table(spark, {"text": "string", "lang": "string"}, rows))


def test_infers_languages_and_mixture_proportions(spark, identifier):
    rows = [
        (1, generate_language_text("aa", 200)),
        (2, f"{generate_language_text('aa', 60)} {generate_language_text('bb', 140)}"),
        (
            3,
            f"{generate_language_text('aa', 50)} {generate_language_text('bb', 50)} {generate_language_text('cc', 100)}",
        ),
        (4, f"{generate_language_text('aa', 2_000)} ber"),
    ]
    predictions = {
        row.doc_id: row
        for row in identifier.identify(create_documents_df(spark, rows)).collect()
    }
    assert predictions[1].mixture == predictions[4].mixture == {"aa": 1.0}
    assert predictions[2].mixture == pytest.approx({"aa": 0.3, "bb": 0.7}, abs=0.03)
    assert predictions[3].mixture == pytest.approx(
        {"aa": 0.25, "bb": 0.25, "cc": 0.5}, abs=0.03
    )
    assert (predictions[2].lang_pred, predictions[2].score) == (
        "bb",
        pytest.approx(0.7, abs=0.03),
    )


def test_edge_case_rows_are_undetermined_only_without_letters(spark, identifier):
    rows = [*EDGE_CASE_ROWS, (1, "12 ½ -- Ⅷ"), (2, "中")]
    predictions = identifier.identify(create_documents_df(spark, rows)).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        assert (
            (row.lang_pred != "und")
            == any(map(str.isalpha, row.text or ""))
            == (row.score > 0)
        )
        assert row.score <= 1


def test_drops_unknown_scripts_and_uniform_mixtures(spark, identifier):
    mixed_text = " ".join(
        generate_language_text(language, 50) for language in SYLLABLES
    )
    docs = create_documents_df(
        spark,
        [
            (1, generate_language_text("bb", 5)),
            (2, "中文"),
            (3, "123"),
            (4, None),
            (5, mixed_text),
        ],
    )
    filtered_df = identifier.keep_identified(docs)
    assert_same_rows(filtered_df.select("doc_id"), [(1,)])
    assert_columns_untouched(filtered_df, docs)


def test_held_out_accuracy(spark, sample_folder, sample_docs):
    predictions_df = (
        queries.language_id(spark, sample_folder)
        .filter("held_out")
        .join(sample_docs, "doc_id")
    )
    assert (
        predictions_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[
            0
        ]
        > 0.98
    )


@pytest.mark.parametrize("rows", [[], [(1, "some words")]])
def test_predicts_undetermined_without_training_labels(spark, rows):
    docs = create_documents_df(spark, rows).withColumn("lang", lit(None).cast("string"))
    predictions_df = train_identifier(docs).identify(docs).select("lang_pred", "score")
    assert_same_rows(predictions_df, [("und", 0.0)] * len(rows))
