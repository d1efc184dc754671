"""K-means clustering of categories by price trend."""

import json
import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    bit_xor,
    col,
    collect_list,
    explode,
    expr,
    from_json,
    get,
    lit,
    log,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from basketline.config import REPORT_WINDOW, DateWindow
from basketline.operators.observations import CATEGORY_KEY, compute_monthly_means
from basketline.sources.scratch import materialize

Centres = list[list[float]]

# Profiles closer than this differ only by rounding error.
_PROFILE_TOLERANCE = 1e-9
_DISTANCES_SQL = """transform(centres, centre -> sqrt(aggregate(
    zip_with(profile, centre, (a, b) -> a - b), 0D, (total, gap) -> total + gap * gap
)))"""


def cluster_category_trends(
    prices: DataFrame,
    window: DateWindow = REPORT_WINDOW,
    k: int = 5,
    num_runs: int = 32,
) -> DataFrame:
    """Run k-means on the centred log mean prices of categories that are priced in every month.

    `cluster_id` is the cluster's minimum category ID, and `distance` is measured to its centre.

    All `num_runs` initializations share one aggregation per iteration, which collects only cluster
    summaries. The higher-cost half of the runs is pruned after each iteration. Unlike MLlib's
    k-means, initialization does not depend on partitioning and no cluster ends up empty.
    """
    profiles = materialize(_build_price_profiles(prices, window))
    runs, best, seen_memberships = _init_centres(profiles, k, num_runs), [], set()
    while runs:
        solutions = _run_kmeans_step(profiles, runs)[: math.ceil(len(runs) / 2)]
        runs, best = [
            _update_centres(solution, k) for solution in solutions
        ], solutions[0]
        if len(runs) == 1 and len(runs[0]) == len(best):
            membership = tuple(cluster.members for cluster in best)
            if membership in seen_memberships:
                break
            seen_memberships.add(membership)

    cluster_ids = lit([cluster.cluster_id for cluster in best]).cast("array<string>")
    return _assign_clusters(profiles, runs).select(
        "category_id", get(cluster_ids, "cluster").alias("cluster_id"), "distance"
    )


def _build_price_profiles(prices: DataFrame, window: DateWindow) -> DataFrame:
    log_price = log("price").alias("log_price")
    centred = transform("months.log_price", lambda value: value - col("level"))
    return (
        compute_monthly_means(prices, CATEGORY_KEY, window)
        .groupBy("category_id")
        .agg(
            sort_array(collect_list(struct("month", log_price))).alias("months"),
            avg(log_price).alias("level"),
        )
        .filter(size("months") == window.month_count)
        .select("category_id", centred.alias("profile"))
    )


def _init_centres(profiles: DataFrame, k: int, num_runs: int) -> list[Centres]:
    """Sample up to `k` profiles per run as initial centres, using a deterministic hash order."""
    sample_window = Window.partitionBy("start").orderBy(
        xxhash64("start", "category_id")
    )
    sampled = (
        profiles.withColumn("start", explode(sequence(lit(1), lit(num_runs))))
        .withColumn("draw", row_number().over(sample_window))
        .filter(col("draw") <= k)
        .groupBy("start")
        .agg(sort_array(collect_list("profile")).alias("centres"))
    )
    return [_deduplicate_centres(row.centres) for row in sampled.collect()]


def _deduplicate_centres(centres: Centres) -> Centres:
    return [
        centre
        for i, centre in enumerate(centres)
        if all(
            math.dist(centre, previous) > _PROFILE_TOLERANCE for previous in centres[:i]
        )
    ]


def _assign_clusters(profiles: DataFrame, runs: Sequence[Centres]) -> DataFrame:
    """Add the nearest centre's index (`cluster`) and `distance` for each run (`attempt`)."""
    # One JSON literal is much faster to build than a literal for every number.
    centres = from_json(lit(json.dumps(runs)), "array<array<array<double>>>")
    return (
        profiles.select("*", posexplode(centres).alias("attempt", "centres"))
        .withColumn("distances", expr(_DISTANCES_SQL))
        .withColumn("distance", array_min("distances"))
        .withColumn("cluster", expr("int(array_position(distances, distance) - 1)"))
    )


def _run_kmeans_step(profiles: DataFrame, runs: Sequence[Centres]) -> list[list[Row]]:
    """Return summaries of each run's non-empty clusters, with the lowest-cost run first."""
    clusters = _assign_clusters(profiles, runs).groupBy("attempt", "cluster")
    summaries = clusters.agg(
        F.min("category_id").alias("cluster_id"),
        bit_xor(xxhash64("category_id")).alias("members"),
        F.sum(F.pow("distance", 2)).alias("cost"),
        Summarizer.mean(array_to_vector("profile")).alias("centre"),
        F.max(struct("distance", "profile")).alias("worst"),
    )
    solutions = defaultdict(list)
    for cluster in sorted(summaries.collect(), key=lambda row: row.cluster_id):
        solutions[cluster.attempt].append(cluster)
    return sorted(
        solutions.values(),
        key=lambda rows: (
            round(sum(c.cost for c in rows), 9),
            [c.members for c in rows],
        ),
    )


def _update_centres(clusters: Sequence[Row], k: int) -> Centres:
    """Return the cluster means, reseeding one missing cluster from the farthest profile."""
    centres = [cluster.centre.toArray().tolist() for cluster in clusters]
    farthest = max(cluster.worst for cluster in clusters)
    if len(centres) < k and farthest.distance > _PROFILE_TOLERANCE:
        centres.append(farthest.profile)
    return centres
