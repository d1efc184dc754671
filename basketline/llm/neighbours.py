"""Approximate nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of each vector are quantised separately, and the vector is assigned to the cell for
its centroid pair. A query probes cells in order of summed distance, using a heap to avoid a full
sort, and the candidates are reranked by exact distance.

Cells are packed contiguously into fixed-size partitions (slabs), so a large cell spans several. A
slab is replicated once per block of queries that probe it, and neither side is broadcast.

A vector is excluded, as entry or query, if it or its `vec_id` is null, if it is all zeros or has
a null or non-finite component, or if its dimension is not the most common one. Other columns are
ignored. Duplicate rows are indexed separately but deduplicated as queries, and results exclude
entries with the query's own id. An empty table gives an empty result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    concat_ws,
    desc,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from basketline.llm.frames import bounded_sample
from basketline.llm.words import lengths_to_offsets, run_start_mask
from basketline.operators.lookup import LookupTable
from basketline.sources.scratch import materialize

SLAB_ENTRIES = 8_192
BLOCK_QUERIES = 4_096
# Limit per vector half. Cell sizes are sent to every task and take at most eight megabytes.
MAX_CENTROIDS = 1_024

_ENTRIES_PER_CELL = 16
_PROBE_SCHEMA = (
    "slab long, query string, query_id long, vector array<double>, cells array<int>"
)
_CANDIDATE_SCHEMA = "query string, query_id long, vec_id long, cell int, score double"


@dataclass(frozen=True)
class Quantiser:
    """Centroids for each vector half. Cell `i * len(second) + j` pairs centroids i and j."""

    first: np.ndarray
    second: np.ndarray

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared distances from each vector half to that half's centroids."""
        halves = np.hsplit(vectors, [self.first.shape[1]])
        return _squared_distances(halves[0], self.first), _squared_distances(
            halves[1], self.second
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first_dists, second_dists = self.distances(vectors)
        return first_dists.argmin(axis=1) * len(self.second) + second_dists.argmin(
            axis=1
        )


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index: materialised `entries`, cell `sizes` and `probes` per query.

    `repeated` maps each duplicate id to its entry count, in the `own` column.
    """

    quantiser: Quantiser
    entries: DataFrame
    repeated: LookupTable
    sizes: np.ndarray
    probes: int

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return each query's approximate top `k` as `query_id`, `rank`, `vec_id` and `score`.

        Queries need a `vec_id` and an `embedding`. Ranks start at 1, the score is the Euclidean
        distance, and ties go to the smaller id.
        """
        dim = self.quantiser.first.shape[1] + self.quantiser.second.shape[1]
        valid_queries = _filter_valid_vectors(queries).filter(F.size("vector") == dim)
        return self._nearest(valid_queries, k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def tuned(self, queries: DataFrame, recall: float, k: int) -> "MultiIndex":
        """Return a copy of the index with the fewest probes that reach `recall` on `queries`.

        Ground truth comes from exhaustive search, so `queries` must be a bounded sample of valid
        vectors.
        """
        ground_truth = replace(self, probes=len(self.sizes))._nearest(queries, k)
        true_cells = ground_truth.groupBy("query").agg(
            collect_list("cell").alias("cells")
        )
        probe_counts = [1]
        for row in true_cells.join(
            queries.withColumn("query", _query_key()), "query"
        ).collect():
            dists = np.add.outer(
                *self.quantiser.distances(np.array([row.vector]))
            ).ravel()
            nonempty_dists = dists[self.sizes > 0]
            probe_counts += [
                np.count_nonzero(nonempty_dists <= dists[cell]) for cell in row.cells
            ]
        return replace(
            self, probes=int(np.quantile(probe_counts, recall, method="higher"))
        )

    def _nearest(self, queries: DataFrame, k: int) -> DataFrame:
        quantiser = self.quantiser
        sizes = self.sizes
        probes = self.probes
        slab_size = SLAB_ENTRIES
        offsets = lengths_to_offsets(sizes)
        queries = queries.distinct().select(_query_key(), "vec_id", "vector")
        queries = queries.toDF("query", "query_id", "vector")

        def plan_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                # Self-matches are excluded from the results, so fetch that many extra candidates.
                min_entries = 4 * k + batch["own"].fill_null(1).to_numpy()
                batch = batch.drop_columns("own")
                for row, dists in enumerate(
                    zip(*quantiser.distances(_to_matrix(batch["vector"])))
                ):
                    cells = _select_probe_cells(
                        *dists, sizes, probes, least_entries=min_entries[row]
                    )
                    slabs, cells = _group_cells_by_slab(cells, offsets, slab_size)
                    probe_batch = batch.take(np.full(len(slabs), row)).append_column(
                        "cells", cells
                    )
                    yield probe_batch.add_column(0, "slab", pa.array(slabs))

        @arrow_udf("long")
        def assign_slab(cells: pa.Array, salt: pa.Array) -> pa.Array:
            cell_ids = cells.to_numpy()
            return pa.array(
                (offsets[cell_ids] + salt.to_numpy() % sizes[cell_ids]) // slab_size
            )

        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(parallelism, math.ceil(queries.count() / BLOCK_QUERIES))
        queries = self.repeated.join(queries, "left").select(*queries.columns, "own")
        probe_df = materialize(
            queries.repartition(num_partitions, "query").mapInArrow(
                plan_probes, _PROBE_SCHEMA
            )
        )
        query_counts = probe_df.groupBy("slab").count()
        num_blocks = ceil(col("count") / BLOCK_QUERIES)
        slabs = LookupTable(
            query_counts.withColumn("block", num_blocks), ["slab"], row_count="count"
        )
        probe_df = slabs.join(probe_df).withColumn(
            "block", pmod(xxhash64("query"), col("block"))
        )
        entries = slabs.join(
            self.entries.withColumn("slab", assign_slab("cell", "spread"))
        )
        entries = entries.withColumn(
            "block", explode(sequence(lit(0), col("block") - 1))
        )
        candidates = (
            entries.groupBy("slab", "block")
            .cogroup(probe_df.groupBy("slab", "block"))
            .applyInArrow(
                lambda slab, query_block: _rerank(slab, query_block, k),
                _CANDIDATE_SCHEMA,
            )
        )
        rank = row_number().over(Window.partitionBy("query").orderBy("score", "vec_id"))
        return candidates.withColumn("rank", rank).filter(col("rank") <= k)


def build_index(
    vectors: DataFrame,
    recall: float = 0.97,
    k: int = 10,
    sample_rows: int = 20_000,
    sample_queries: int = 200,
) -> MultiIndex:
    """Index every row with a valid `vec_id` and `embedding`.

    Centroids are fitted on at most `sample_rows` rows. For `sample_queries` of those, the exact `k`
    nearest neighbours are found by brute force, and the probe count is tuned to reach `recall`.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    dim_counts = valid_vectors.groupBy(F.size("vector").alias("width")).count()
    dim, num_rows = dim_counts.orderBy(desc("count"), "width").first() or (0, 0)
    valid_vectors = valid_vectors.filter(F.size("vector") == dim)
    sample = bounded_sample(valid_vectors, sample_rows)
    points = (
        _to_matrix(sample["vector"].combine_chunks()) if num_rows else np.zeros((1, 0))
    )
    num_centroids = min(
        max(1, math.isqrt(num_rows // _ENTRIES_PER_CELL)), MAX_CENTROIDS
    )
    quantiser = Quantiser(
        *(_fit_kmeans(half, num_centroids) for half in np.hsplit(points, [dim // 2]))
    )

    @arrow_udf("int")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        return pa.array(quantiser.cells(_to_matrix(embeddings)), pa.int32())

    salt = xxhash64(monotonically_increasing_id())
    entries = materialize(
        valid_vectors.withColumns({"cell": assign_cell("vector"), "spread": salt})
    )
    cell_counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(len(quantiser.first) * len(quantiser.second), np.int64)
    sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    ids = (
        entries.groupBy(col("vec_id").alias("query_id"))
        .count()
        .filter(col("count") > 1)
    )
    duplicates = LookupTable(
        ids.withColumn("own", col("count")), ["query_id"], row_count="count"
    )
    queries = vectors.sparkSession.createDataFrame(sample[:sample_queries])
    return MultiIndex(quantiser, entries, duplicates, sizes, len(sizes)).tuned(
        queries, recall, k
    )


def iter_cells_by_distance(first: np.ndarray, second: np.ndarray) -> Iterator[int]:
    """Yield all cells in ascending order of summed distance (the multi-sequence algorithm)."""
    rows = np.argsort(first).tolist()
    columns = np.argsort(second).tolist()
    row_dists = first[rows].tolist()
    column_dists = second[columns].tolist()
    frontier = [(row_dists[0] + column_dists[0], 0, 0)]
    while frontier:
        _, row, column = heappop(frontier)
        yield rows[row] * len(columns) + columns[column]
        if column + 1 < len(columns):
            heappush(
                frontier, (row_dists[row] + column_dists[column + 1], row, column + 1)
            )
        if column == 0 and row + 1 < len(rows):
            heappush(frontier, (row_dists[row + 1] + column_dists[0], row + 1, 0))


def _select_probe_cells(
    first: np.ndarray,
    second: np.ndarray,
    sizes: np.ndarray,
    probes: int,
    least_entries: int,
) -> np.ndarray:
    """Select the nearest `probes` non-empty cells, plus more if needed to reach `least_entries`."""
    cells, num_entries = [], 0
    for cell in iter_cells_by_distance(first, second):
        if size := sizes[cell]:
            cells.append(cell)
            num_entries += size
            if len(cells) >= probes and num_entries >= least_entries:
                break
    return np.sort(np.array(cells, np.int32))


def _group_cells_by_slab(
    cells: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, pa.ListArray]:
    """Return the slabs that `cells` span and the cells in each. `cells` must be sorted."""
    first_slabs = offsets[cells] // size
    last_slabs = (offsets[cells + 1] - 1) // size
    slabs = _concat_ranges(first_slabs, last_slabs + 1)
    bounds = np.append(np.flatnonzero(run_start_mask(slabs)), len(slabs)).astype(
        np.int32
    )
    return slabs[bounds[:-1]], pa.ListArray.from_arrays(
        bounds, cells.repeat(last_slabs + 1 - first_slabs)
    )


def _rerank(slab: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Return each query's `k` nearest entries from the cells it probes in this slab."""
    slab = slab.sort_by("cell")
    cells = slab["cell"].to_numpy()
    ids = slab["vec_id"].to_numpy()
    vectors = _to_matrix(slab["vector"].combine_chunks())
    query_indices, entry_indices, scores = [], [], []
    query_rows = zip(
        queries["query_id"].to_pylist(), queries["vector"], queries["cells"]
    )
    for query_index, (query_id, vector, probe_cells) in enumerate(
        query_rows if len(slab) else ()
    ):
        rows = _concat_ranges(
            *(
                cells.searchsorted(probe_cells.values, side)
                for side in ("left", "right")
            )
        )
        rows = rows[ids[rows] != query_id]
        diffs = vectors.take(rows, axis=0)
        diffs -= vector.values.to_numpy()
        distances = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
        candidates = np.flatnonzero(distances <= np.sort(distances)[:k].max(initial=0))
        top_k = candidates[
            np.lexsort((ids[rows[candidates]], distances[candidates]))[:k]
        ]
        query_indices += [query_index] * len(top_k)
        entry_indices += rows[top_k].tolist()
        scores += distances[top_k].tolist()
    query_keys = queries.select(["query", "query_id"]).take(
        np.array(query_indices, np.int64)
    )
    matches = slab.select(["vec_id", "cell"]).take(np.array(entry_indices, np.int64))
    names = [*query_keys.column_names, *matches.column_names, "score"]
    return pa.table(
        [*query_keys.columns, *matches.columns, np.array(scores, float)], names=names
    )


def _filter_valid_vectors(table: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_df = table.filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    )
    return valid_df.select(col("vec_id").cast("long"), vector.alias("vector"))


def _query_key() -> Column:
    """Build a key from the id and vector hash to distinguish queries that share an id."""
    return concat_ws(" ", "vec_id", xxhash64("vector"))


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1 if len(vectors) else 0)


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, end)` into one array."""
    offsets = lengths_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    dot_products = points @ centroids.T
    return (
        (points**2).sum(axis=1)[:, None] - 2 * dot_products + (centroids**2).sum(axis=1)
    )


def _fit_kmeans(points: np.ndarray, count: int, steps: int = 12) -> np.ndarray:
    """Run Lloyd's algorithm, initialised with the first `count` distinct points (all, if fewer)."""
    centroids = points[np.sort(np.unique(points, axis=0, return_index=True)[1])[:count]]
    for _ in range(steps):
        chunks = np.array_split(points, 1 + len(points) // 2_048)
        labels = np.concatenate(
            [_squared_distances(c, centroids).argmin(axis=1) for c in chunks]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
