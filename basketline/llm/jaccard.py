"""Exact Jaccard similarity self-join on word shingles, using signature trees.

Sets are deduplicated, then assigned to canopies so that every similar pair shares a canopy
(`shingles.py`). Each canopy has a signature tree. Its lower levels are bounded-size tiles that are
traversed within a task (`signature_tree.py`); most canopies fit in one tile. In a larger canopy,
tiles are grouped into branches, and Spark traverses those two levels with joins, applying the same
pruning.

To find groups, each tile is first self-joined, with every set in a multi-tile canopy assigned to
two tiles so that the tiles overlap. Sets connected by this pass form one branch, which needs no
further self-join. The cost of a near-duplicate cluster is therefore linear rather than quadratic
in its size, and no edge that could merge two groups is missed.

A text's set contains its distinct n-grams of `width` words, with A-Z lowercased; a shorter text
produces one shingle. A null text, or one without words, has an empty set and matches nothing. Rows
with the same id and text count as one document. Rows that only share an id, or have a null id, are
separate documents, and null ids sort last. Empty input returns an empty result.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    arrow_udf,
    bitmap_or_agg,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from basketline.llm.frames import document_id, sanitized_text
from basketline.llm.shards import SHARD_BYTES, ShardedCorpus
from basketline.llm.shingles import build_shingle_sets
from basketline.llm.signature_tree import (
    Nodes,
    TokenSets,
    folded_root,
    may_reach_threshold,
    find_similar_pairs,
)
from basketline.operators.graph import connected_components
from basketline.operators.lookup import LookupTable
from basketline.schemas import unique_column_name
from basketline.sources.scratch import materialize

_Links = tuple[np.ndarray, np.ndarray]

_BRANCH_KEYS = ["canopy", "branch"]
_TILE_KEYS = [*_BRANCH_KEYS, "tile"]
_TILE_NODE_SCHEMA = "canopy long, branch long, tile long, bitmaps binary, smallest long, largest long, hidden long"
# Branch ids for sets not known to be connected. The smaller set in a similar pair must meet an
# overlap bound stricter than the threshold, so two sets below that bound ("thin") never match.
_MIXED, _THIN = -1, -2
# Minimum weight of a set, in shingles. This bounds the number of sets per tile.
_MIN_WEIGHT = 256


@dataclass(frozen=True)
class JaccardJoin:
    """Match documents whose shingle sets have a Jaccard similarity of at least `similarity`."""

    similarity: float = 0.75
    width: int = 5
    tile_shingles: int = 131_072
    shard_bytes: int = SHARD_BYTES

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1 or self.width < 1:
            raise ValueError(
                "similarity must be above 0 and at most 1, and width at least 1"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's minimum id)."""
        return self._grouped(docs).select("doc_id", "n_shingles", "component_id")

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each group, preserving all input columns."""
        key_col, row_number_col, drop_key_col = (
            unique_column_name(docs, name) for name in ("identity", "place", "loser")
        )
        duplicates = self._grouped(docs).filter(~col("kept"))
        duplicates = duplicates.select(
            concat_ws(" ", "text_md5", "doc_id").alias(drop_key_col)
        ).distinct()
        return (
            docs.withColumn(
                key_col, concat_ws(" ", md5(sanitized_text()), document_id())
            )
            .withColumn(
                row_number_col,
                row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
            )
            .filter(col(row_number_col) == 1)
            .join(duplicates, col(key_col) == col(drop_key_col), "left_anti")
            .drop(key_col, row_number_col)
        )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all edges between distinct similar sets, and the document-to-set mapping.

        Edges are pairs of set ids `a`, `b`. The mapping has `doc_id` and `set`, which is null for
        a document that shares too few shingles with the corpus to match anything.
        """
        rows, sets = self._distinct_sets(docs)
        members = self._members(sets).withColumn("branch", self._unconnected_branch())
        edges = self._traverse(members, sets, _order_pairs)
        set_id_lookup = _build_lookup(
            sets.select("set_key", "set", "copies"), ["set_key"], "copies"
        )
        return edges.distinct(), set_id_lookup.join(rows, "left").select(
            "doc_id", "set"
        )

    @property
    def _threshold(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator(1_000_000)

    def _distinct_sets(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        corpus = ShardedCorpus(docs, self.shard_bytes)
        rows = materialize(build_shingle_sets(corpus, self.width, self._threshold))
        rank = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "text_md5")
        rows = rows.withColumn("rank", rank)
        sets = (
            rows.dropna(subset="set_key")
            .groupBy("set_key")
            .agg(
                F.min("rank").alias("rank"),
                count("*").alias("copies"),
                *(
                    any_value(name).alias(name)
                    for name in ("n_shingles", "shared", "canopies")
                ),
            )
        )
        sets = sets.withColumn("set", monotonically_increasing_id())
        sets = sets.withColumn("n_shared", size("shared"))
        return rows.drop("shared", "canopies"), materialize(sets)

    def _grouped(self, docs: DataFrame) -> DataFrame:
        rows, sets = self._distinct_sets(docs)
        labels = self._connect(sets)
        groups = labels.groupBy("label").agg(
            F.min("rank").alias("first"), count("*").alias("n")
        )
        representatives = (
            _build_lookup(groups, ["label"], "n")
            .join(labels)
            .select("set_key", "first", "copies")
        )
        min_rank = coalesce("first", "rank")
        return (
            _build_lookup(representatives, ["set_key"], "copies")
            .join(rows, "left")
            .withColumns(
                {"component_id": min_rank["doc_id"], "kept": min_rank == col("rank")}
            )
        )

    def _connect(self, sets: DataFrame) -> DataFrame:
        """Return the sets with a connected-component `label` and without their shingles."""
        members = self._tiled(
            self._members(sets).withColumn("branch", lit(_MIXED)), least_sets=2
        )
        second_tile = pmod(xxhash64("set", "canopy", "tile"), col("tiles"))
        assigned_tiles = explode(array_distinct(array("tile", second_tile)))
        tiles = (
            _with_shingles(members, sets)
            .withColumn("tile", assigned_tiles)
            .withColumn("side", lit(0))
        )
        labels = sets.drop("shared").withColumn("label", col("set"))
        labels = _merge_labels(
            labels, self._join_tiles(tiles, _TILE_KEYS, _build_spanning_forest)
        )

        multi_tile_members = members.filter(col("tiles") > 1).drop(
            "branch", "label", "tile", "tiles"
        )
        if multi_tile_members.isEmpty():
            return labels
        multi_tile_members = materialize(
            multi_tile_members.join(labels.select("set", "label"), "set")
        )
        clusters = _aggregate_weights(multi_tile_members, ["canopy", "label"])
        clusters = clusters.filter(col("weight") * 8 >= self.tile_shingles)
        clusters = clusters.select(
            "canopy", "label", "sets", col("label").alias("branch")
        )
        branch_members = _build_lookup(clusters, ["canopy", "label"], "sets").join(
            multi_tile_members, "left"
        )
        branch_members = branch_members.withColumn(
            "branch", coalesce("branch", self._unconnected_branch())
        )
        return _merge_labels(
            labels, self._traverse(branch_members, sets, _build_spanning_forest)
        )

    @staticmethod
    def _members(sets: DataFrame) -> DataFrame:
        canopy = explode("canopies").alias("canopy")
        label = col("set").alias("label")
        return sets.select(canopy, "set", label, "n_shingles", "n_shared")

    def _unconnected_branch(self) -> Column:
        min_overlap_ratio = 2 * self._threshold / (1 + self._threshold)
        n_shared = col("n_shared").cast("long")
        is_thin = (
            n_shared * min_overlap_ratio.denominator
            < col("n_shingles") * min_overlap_ratio.numerator
        )
        return when(is_thin, _THIN).otherwise(_MIXED).cast("long")

    def _tiled(self, members: DataFrame, least_sets: int = 1) -> DataFrame:
        """Hash-partition each branch's members into as many `tiles` as its weight requires."""
        branches = _aggregate_weights(members, _BRANCH_KEYS).filter(
            col("sets") >= least_sets
        )
        num_tiles = ceil(col("weight") / self.tile_shingles).alias("tiles")
        with_tile_counts = _build_lookup(
            branches.select(*_BRANCH_KEYS, "sets", num_tiles), _BRANCH_KEYS, "sets"
        ).join(members)
        return with_tile_counts.withColumn(
            "tile", pmod(xxhash64("canopy", "set"), col("tiles"))
        )

    def _traverse(
        self, members: DataFrame, sets: DataFrame, build_edges: Callable
    ) -> DataFrame:
        """Prune branch pairs, then tile pairs, and return the edges between their similar sets."""
        members = materialize(_with_shingles(self._tiled(members), sets))
        tiles = materialize(
            members.groupBy(*_TILE_KEYS).applyInArrow(
                _build_tile_node, _TILE_NODE_SCHEMA
            )
        )
        branches = tiles.groupBy(*_BRANCH_KEYS).agg(
            bitmap_or_agg("bitmaps").alias("bitmaps"),
            F.min("smallest").alias("smallest"),
            F.max("largest").alias("largest"),
            F.max("hidden").alias("hidden"),
        )
        left = col("left")
        right = col("right")
        is_candidate_pair = self._may_link()
        left_branch = col("left_branch")
        right_branch = col("right_branch")
        branch_pairs = (
            _as_join_side(branches, "left")
            .join(_as_join_side(branches, "right"), "canopy")
            .filter(
                (left_branch < right_branch)
                | ((left_branch == _MIXED) & (right_branch == _MIXED))
            )
            .filter(is_candidate_pair(left, right))
            .drop("left", "right")
        )
        tile_pairs = (
            branch_pairs.join(_as_join_side(tiles, "left"), ["canopy", "left_branch"])
            .join(_as_join_side(tiles, "right"), ["canopy", "right_branch"])
            .filter((left_branch < right_branch) | (left["tile"] <= right["tile"]))
            .filter(is_candidate_pair(left, right))
        )
        tile_keys = (
            struct(*(node[name].alias(name) for name in _TILE_KEYS))
            for node in (left, right)
        )
        tile_pairs = tile_pairs.select(array_distinct(array(*tile_keys)).alias("pair"))
        sides = tile_pairs.select("pair", posexplode("pair").alias("side", "end"))
        pair_members = members.join(sides.select("pair", "side", "end.*"), _TILE_KEYS)
        return self._join_tiles(pair_members, ["pair"], build_edges)

    def _may_link(self) -> Callable[[Column, Column], Column]:
        threshold = self._threshold

        @arrow_udf("boolean")
        def is_candidate_pair(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array(
                may_reach_threshold(
                    _unpack_nodes(left), _unpack_nodes(right), threshold
                )
            )

        return is_candidate_pair

    def _join_tiles(
        self, members: DataFrame, group_keys: list[str], build_edges: Callable
    ) -> DataFrame:
        """Return edges between labels by joining each group's two sides, or self-joining one `side`."""
        threshold = self._threshold

        def find_edges(rows: pa.Table) -> pa.Table:
            sides = [
                rows.filter(pc.equal(rows["side"], side))
                for side in rows["side"].unique()
            ]
            left_idx, right_idx = find_similar_pairs(
                [_unpack_sets(side) for side in sides], threshold
            )
            edges = build_edges(
                sides[0]["label"].to_numpy()[left_idx],
                sides[-1]["label"].to_numpy()[right_idx],
            )
            return pa.table(list(edges), names=["a", "b"])

        projected_df = members.select(
            *group_keys, "side", "label", "n_shingles", "shared"
        )
        return projected_df.groupBy(*group_keys).applyInArrow(
            find_edges, "a long, b long"
        )


def _build_lookup(
    df: DataFrame, join_keys: list[str], row_count_col: str
) -> LookupTable:
    """Build a lookup with broadcasting disabled, since every table here grows with the corpus."""
    return LookupTable(df, join_keys, row_count_col, may_broadcast=False)


def _aggregate_weights(members: DataFrame, group_keys: list[str]) -> DataFrame:
    weight = F.sum(greatest("n_shared", lit(_MIN_WEIGHT))).alias("weight")
    return members.groupBy(*group_keys).agg(weight, count("*").alias("sets"))


def _with_shingles(members: DataFrame, sets: DataFrame) -> DataFrame:
    return members.join(sets.select("set", "shared").hint("merge"), "set")


def _as_join_side(nodes: DataFrame, side: str) -> DataFrame:
    branch = col("branch").alias(f"{side}_branch")
    return nodes.select("canopy", branch, struct("*").alias(side))


def _merge_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign a single label to all sets whose labels are connected by `edges`."""
    edges = materialize(edges)
    if edges.isEmpty():
        return labels
    components = connected_components(edges, may_broadcast=False).toDF(
        "label", "merged"
    )
    components = _build_lookup(
        components.join(labels.groupBy("label").count(), "label"), ["label"], "count"
    )
    relabelled = components.join(labels, "left").withColumn(
        "label", coalesce("merged", "label")
    )
    return relabelled.drop("merged")


def _unpack_sets(rows: pa.Table) -> TokenSets:
    shared_shingles = rows["shared"].combine_chunks()
    lengths = shared_shingles.value_lengths().to_numpy()
    return TokenSets(
        shared_shingles.flatten().to_numpy(), lengths, rows["n_shingles"].to_numpy()
    )


def _build_tile_node(rows: pa.Table) -> pa.Table:
    root = folded_root(_unpack_sets(rows))
    node = root._asdict() | {"bitmaps": [root.bitmaps.tobytes()]}
    return pa.table({name: rows[name][:1] for name in _TILE_KEYS} | node)


def _unpack_nodes(structs: pa.StructArray) -> Nodes:
    bitmaps = np.frombuffer(b"".join(structs.field("bitmaps").to_pylist()), np.uint64)
    bounds = (structs.field(name).to_numpy() for name in Nodes._fields[1:])
    return Nodes(bitmaps.reshape(len(structs), -1), *bounds)


def _order_pairs(a: np.ndarray, b: np.ndarray) -> _Links:
    return np.minimum(a, b), np.maximum(a, b)


def _build_spanning_forest(a: np.ndarray, b: np.ndarray) -> _Links:
    """Reduce the edges to at most one per label, pointing to its component's minimum label."""
    labels, endpoints = np.unique(np.stack([a, b]), return_inverse=True)
    roots = np.arange(len(labels))
    while (
        endpoints := roots[endpoints][:, roots[endpoints[0]] != roots[endpoints[1]]]
    ).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_non_root = labels != labels[roots]
    return labels[is_non_root], labels[roots][is_non_root]
