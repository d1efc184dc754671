import math
from dataclasses import replace

import numpy as np
import pytest

from basketline.llm import neighbours, queries
from basketline.llm.neighbours import build_index, iter_cells_by_distance
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_same_rows


def create_embeddings_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def compute_recall(results, vectors: dict[int, np.ndarray]) -> float:
    """Return recall@10 for the search results, asserting that each score is the exact distance."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    hits = 0
    for row in results:
        distances = np.linalg.norm(matrix - vectors[row.query_id], axis=1)
        assert row.score == pytest.approx(distances[ids == row.vec_id][0], rel=1e-12)
        hits += row.vec_id in ids[np.argsort(distances)[1:11]]
    return hits / len(results)


def test_iterates_all_cells_in_summed_distance_order():
    rng = np.random.default_rng(0)
    first_distances = rng.random(7)
    second_distances = rng.random(5)
    expected = np.argsort(np.add.outer(first_distances, second_distances).ravel())
    assert (
        list(iter_cells_by_distance(first_distances, second_distances))
        == expected.tolist()
    )


def test_clustered_vectors_need_few_probes_across_slabs_and_query_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "SLAB_ENTRIES", 100)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 50)
    rng = np.random.default_rng(0)
    points = 6 * rng.normal(size=(30, 9)).repeat(100, axis=0) + rng.normal(
        size=(3_000, 9)
    )
    vectors_df = create_embeddings_df(spark, list(enumerate(points.tolist())))
    index = build_index(vectors_df, sample_rows=1_000)
    results = index.search(vectors_df.filter("vec_id % 50 = 0")).collect()
    assert (
        len(results) == 600 and compute_recall(results, dict(enumerate(points))) >= 0.9
    )
    assert (
        index.sizes.sum() == 3_000 and index.probes < np.count_nonzero(index.sizes) / 4
    )


def test_recall_on_sample_embeddings(spark, sample_folder):
    rows = queries.read_table(spark, sample_folder, "embeddings").collect()
    vectors = {row.vec_id: np.array(row.embedding) for row in rows}
    results = queries.nearest_neighbours(spark, sample_folder).collect()
    assert len(results) == 10 * sum(vec_id % 100 == 0 for vec_id in vectors)
    assert compute_recall(results, vectors) >= 0.9


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    valid_rows = [(0, [1.0, 0.0])] * 2 + [
        (3, [1.0, 1.0]),
        (2, [1.0, -1.0]),
        (9, [1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0],
    ]
    vectors_df = create_embeddings_df(
        spark, [*valid_rows, (None, [1.0, 0.0]), *((100, v) for v in invalid_vectors)]
    )
    results_df = build_index(vectors_df).search(vectors_df.filter("vec_id % 100 = 0"))
    assert_same_rows(results_df, [(0, 1, 9, 0.0), (0, 2, 2, 1.0), (0, 3, 3, 1.0)])


def test_oversized_cell_is_fully_scanned(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SLAB_ENTRIES", 20)
    vectors_df = create_embeddings_df(
        spark, [(n, [1.0, float(n % 3 * n)]) for n in range(300)]
    )
    results_df = (
        build_index(vectors_df).search(vectors_df.filter("vec_id = 0")).orderBy("rank")
    )
    assert [row.vec_id for row in results_df.collect()] == list(range(3, 33, 3))


def test_probes_more_cells_when_query_cell_has_only_self_matches(spark):
    other_rows = [(n, [float(n % 17), float(n // 17)]) for n in range(1, 300)]
    vectors_df = create_embeddings_df(spark, [(0, [99.0, 99.0])] * 150 + other_rows)
    index = replace(build_index(vectors_df), probes=1)
    assert index.search(vectors_df.filter("vec_id = 0").limit(1)).count() == 10


def test_empty_table(spark):
    vectors_df = create_embeddings_df(spark, [])
    assert build_index(vectors_df).search(vectors_df).isEmpty()
