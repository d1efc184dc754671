"""Shortest paths and connected components, each in a logarithmic number of iterations.

Every iteration is materialized to shared storage, which truncates the lineage and limits
recomputation after an executor failure to one iteration.
"""

from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from basketline.operators.lookup import LookupTable
from basketline.sources.scratch import materialize, release

_ID_ORDERED_STEPS = 3


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest `distance` in hops from each `source` to every other reachable `target`.

    Cycles are allowed. Each iteration doubles the search depth. Any longer shortest path begins
    with a shortest path of exactly the current depth, so only those paths are extended.
    """
    not_self_loop = col("source") != col("target")
    paths = edges.filter(not_self_loop).select(
        "source", "target", lit(1).alias("distance")
    )
    paths, depth = paths.distinct(), 1
    while True:
        frontier = paths.filter(col("distance") == depth).toDF(
            "source", "via", "covered"
        )
        extended = frontier.join(paths.toDF("via", "target", "further"), "via").select(
            "source", "target", (col("covered") + col("further")).alias("distance")
        )
        updated_paths = materialize(
            paths.unionByName(extended.filter(not_self_loop))
            .groupBy("source", "target")
            .agg(F.min("distance").alias("distance"))
        )
        release(paths)
        paths, depth = updated_paths, 2 * depth
        if paths.filter(col("distance") == depth).isEmpty():
            return paths


def connected_components(edges: DataFrame, may_broadcast: bool = True) -> DataFrame:
    """Label each `node` of the (`a`, `b`) edges with its `component`, identified by a member's ID.

    Each iteration labels every node with the lowest-ranked of itself and its neighbours, then
    relabels the edges. Early iterations rank by ID, which resolves stars and cliques immediately.
    Later ones rank by hash, which shrinks even a long chain by a constant fraction per iteration
    (randomised contraction; Boegeholz, Brand and Todor, 2020). `may_broadcast` is passed to
    `LookupTable`.
    """
    arcs = edges.select(
        inline(array(_directed_edge("a", "b"), _directed_edge("b", "a")))
    )
    arcs = materialize(arcs.filter(col("node") != col("neighbour")).distinct())
    label_history = []
    for step in count():
        label = F.min(
            least(_ranked_node("node", step), _ranked_node("neighbour", step))
        )["id"]
        labels = arcs.groupBy("node").agg(
            label.alias("component"), F.count("*").alias("degree")
        )
        lookup = LookupTable(labels, ["node"], "degree", may_broadcast)
        label_history.append(lookup.table)
        # Each pass relabels one endpoint and reverses the arc, so two passes relabel both.
        relabelled = arcs
        for _ in range(2):
            relabelled = (
                lookup.join(relabelled)
                .select("neighbour", "component")
                .toDF("node", "neighbour")
            )
        contracted = materialize(
            relabelled.filter(col("node") != col("neighbour")).distinct()
        )
        release(arcs)
        arcs = contracted
        if arcs.isEmpty():
            return reduce(
                partial(_propagate_labels, may_broadcast), reversed(label_history)
            )


def _ranked_node(node: str, step: int) -> Column:
    rank = lit(0) if step < _ID_ORDERED_STEPS else xxhash64(lit(step), node)
    return struct(rank.alias("rank"), col(node).alias("id"))


def _directed_edge(node: str, neighbour: str) -> Column:
    return struct(col(node).alias("node"), col(neighbour).alias("neighbour"))


def _propagate_labels(
    may_broadcast: bool, later: DataFrame, earlier: DataFrame
) -> DataFrame:
    """Propagate component labels from a later iteration to the nodes of an earlier one."""
    members = earlier.toDF("member", "node")
    labels = later.join(members.groupBy("node").count(), "node")
    relabelled = LookupTable(labels, ["node"], "count", may_broadcast).join(
        members, "left"
    )
    return relabelled.select("member", coalesce("component", "node")).toDF(
        "node", "component"
    )
