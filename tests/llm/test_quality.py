import numpy as np
import pyarrow as pa
import pytest

from basketline.llm import queries
from basketline.llm.quality import (
    STATISTICS,
    FourierFeatures,
    fit_isotonic_regression,
    compute_text_statistics,
    train_quality_model,
)
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import table

LABEL_SCHEMA = {"doc_id": "bigint", "quality": "int"}


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    features = FourierFeatures(np.zeros(3), rng.normal(size=(3, 5_000)))(points)
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.05)


def test_isotonic_regression_pools_adjacent_violators():
    bins = np.array([[2, 0, 0], [1, 1, 1], [0, 0, 0], [3, 6, 0], [1, 3, 1]], float)
    assert [list(means) for means in fit_isotonic_regression(bins)] == [
        [0, 1.75, 3],
        [0, 0.25, 1],
    ]


def test_computes_statistics_for_short_text():
    stats = dict(
        zip(
            STATISTICS,
            compute_text_statistics(pa.array(["", "Ab 1 #\nAb 1 #", "x"]))[1],
        )
    )
    stat_names = [
        "capital",
        "digit",
        "symbol",
        "letterless_word",
        "distinct_trigram",
        "distinct_line",
    ]
    assert [stats[f"{name}_share"] for name in stat_names] == [
        0.25,
        0.25,
        0.25,
        4 / 6,
        0.75,
        0.5,
    ]


def test_model_learns_length_range_despite_edge_case_rows(spark):
    lengths = [[3, 30, 300][doc_id % 3] + doc_id % 2 for doc_id in range(150)]
    rows = [
        (doc_id, generate_text(doc_id, length)) for doc_id, length in enumerate(lengths)
    ]
    labels = [(doc_id, int(doc_id % 3 == 1)) for doc_id in range(120)]
    labels += [(None, 1), (130, None), (1, 1), (901, 0)]
    docs = create_documents_df(spark, rows + EDGE_CASE_ROWS)
    scored = (
        train_quality_model(docs, table(spark, LABEL_SCHEMA, labels))
        .score(docs)
        .collect()
    )
    assert len(scored) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored
    )
    scores = {row.doc_id: row.score for row in scored}
    assert all(
        (scores[doc_id] >= 0.5) == (doc_id % 3 == 1) for doc_id in range(120, 150)
    )
    assert scores[901] == pytest.approx(scores[902])


@pytest.mark.parametrize("rows", [[], [(1, "text")]])
def test_scores_default_to_one_half_without_labels(spark, rows):
    docs = create_documents_df(spark, rows)
    scored = train_quality_model(docs, table(spark, LABEL_SCHEMA, [])).score(docs)
    assert [row.score for row in scored.collect()] == [0.5] * len(rows)


def test_held_out_accuracy_and_calibration(spark, sample_folder):
    labels = queries.read_table(spark, sample_folder, "labels")
    held_out = queries.quality_scores(spark, sample_folder).where("held_out")
    predictions = held_out.join(labels, "doc_id").toPandas()
    assert (predictions.predicted == predictions.quality).mean() > 0.95
    assert ((predictions.score - predictions.quality) ** 2).mean() < 0.04
