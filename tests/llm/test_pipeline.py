from pyspark.sql.functions import length

import corpus_pipeline
from basketline.llm.bpe import BytePairCodec
from basketline.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    create_documents_df,
    apply_random_edits,
    collect_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, table

SCHEMA = {"doc_id": "bigint", "text": "string", "lang": "string", "source": "string"}


def test_each_stage_transforms_previous_stage_output(spark):
    rows = [
        (n, generate_text(n, 3_000), "aa", "small" if n < 4 else "large")
        for n in range(30)
    ]
    rows += [
        (50, "12 34", "aa", "large"),
        (51, generate_text(1, 3_000) + "\n", None, "small"),
    ]
    rows += [(52, apply_random_edits(generate_text(2, 3_000), 0, 9), "aa", "large")]
    rows += [(doc_id, text, None, None) for doc_id, text in EDGE_CASE_ROWS]
    docs = add_conflicting_columns(
        table(spark, SCHEMA, rows).withColumn("n_chars", length("text"))
    )

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "unused")))
    ids = [
        [row.doc_id for row in result.select("doc_id").collect()] for result in results
    ]
    dropped_ids = [set(before) - set(after) for before, after in zip(ids, ids[1:])]
    assert dropped_ids[:3] == [{50, 901, 902, 903}, {1}, {52, 905}]
    assert dropped_ids[3] and ids[4].count(0) > 1
    assert_columns_untouched(results[4], docs)
    decoded = BytePairCodec.load().decode("token_ids").cast("string")
    assert_same_rows(
        results[5].select("doc_id", decoded), collect_documents(results[4])
    )


def test_tokenize_stage_round_trips_every_row(spark):
    tokenized = corpus_pipeline.tokenize(
        spark, create_documents_df(spark, EDGE_CASE_ROWS), "unused"
    )
    expected = [
        (doc_id, brute_force.sha256(text or "")) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(tokenized.select("doc_id", "decoded_sha256"), expected)


def test_pipeline_handles_empty_input(spark, tmp_path):
    table(spark, SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "token_ids", "decoded_sha256"] and result.isEmpty()
    )
