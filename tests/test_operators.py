"""Tests comparing generic operators with brute-force results on default and skewed-key code paths."""

import random
import statistics
from collections import defaultdict
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketline.operators import lookup, median
from basketline.operators.asof import join_nearest
from basketline.operators.graph import connected_components, shortest_paths
from tests.support import assert_same_rows, day, table

keys = st.sampled_from(["a", "b", None])
days = st.none() | st.integers(0, 12).map(
    lambda n: day("2025-12-25") + timedelta(days=n)
)


@pytest.fixture(params=["broadcast", "split", "shuffle"])
def either_join(request, monkeypatch):
    if request.param == "split":
        monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
        monkeypatch.setattr(lookup, "HOT_KEYS", 2)
        monkeypatch.setattr(lookup, "HOT_ROWS", 2)
    if request.param == "shuffle":
        monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)


@settings(max_examples=20, deadline=None, derandomize=True, database=None)
@given(
    left=st.lists(st.tuples(keys, days), max_size=25),
    right=st.dictionaries(
        st.tuples(keys, days), st.none() | st.integers(0, 9), max_size=10
    ),
)
def test_nearest_join_matches_brute_force_search(spark, left, right):
    def find_nearest(key, left_date):
        right_dates = [
            date for k, date in right if key and left_date and date and k == key
        ]
        nearest_date = min(
            right_dates, key=lambda date: (abs(date - left_date), date), default=None
        )
        return nearest_date, right[key, nearest_date] if nearest_date else None

    candidates = [(*key, value) for key, value in right.items()]
    joined = join_nearest(
        table(spark, {"key": "string", "on": "date"}, left),
        table(spark, {"key": "string", "other": "date", "value": "int"}, candidates),
        "on",
        "other",
        by=["key"],
    )
    assert_same_rows(joined, [(*row, *find_nearest(*row)) for row in left])


def test_nearest_join_rejects_ambiguous_columns(spark):
    df = table(spark, {"on": "date"}, [])
    with pytest.raises(ValueError, match="both sides have on"):
        join_nearest(df, df, "on", "on")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_builtin_join(spark, either_join, how):
    join_keys = ["hot"] * 30 + [None] * 20 + ["a", "b", "b", "absent"]
    df = table(spark, {"n": "int", "key": "string"}, enumerate(join_keys))
    entries = [("hot", 1), ("a", None), ("b", 3), ("unused", 4), (None, 5)]
    lookup_df = table(spark, {"key": "string", "value": "int"}, entries)
    joined = lookup.LookupTable(lookup_df, ["key"]).join(df, how)
    assert_same_rows(joined, df.join(lookup_df, "key", how))


@pytest.mark.parametrize("kinds", [("int", "bigint"), ("bigint", "int")])
def test_lookup_preserves_rows_when_join_key_types_differ(spark, either_join, kinds):
    df = spark.range(40).selectExpr(f"CAST(if(id % 2 = 0, 0, id) AS {kinds[0]}) AS key")
    lookup_df = df.groupBy(df.key.cast(kinds[1]).alias("key")).count()
    assert_same_rows(
        lookup.LookupTable(lookup_df, ["key"], row_count="count").join(df), df
    )


@pytest.mark.parametrize("values_per_task", [median.VALUES_PER_TASK, 20])
def test_median_bounds_are_exact(spark, monkeypatch, values_per_task):
    monkeypatch.setattr(median, "VALUES_PER_TASK", values_per_task)
    rng = random.Random(1)
    groups = {
        "spread": [
            rng.lognormvariate(0, 20) * rng.choice([-1, 1]) for _ in range(3000)
        ],
        "two camps": [offset + rng.random() for offset in (0, 1e9) for _ in range(200)],
        "lopsided": [float(n) for n in range(100)] + [99.0] * 401,
        "pair": [1.0, None, 2.0],
        "single": [0.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        ("none", None)
    ]
    expected = [("none", 0, None, None)]
    for key, values in groups.items():
        non_null = [value for value in values if value is not None]
        bounds = statistics.median_low(non_null), statistics.median_high(non_null)
        expected.append((key, len(non_null), *bounds))
    values = table(spark, {"key": "string", "x": "double"}, rows)
    assert_same_rows(median.compute_median_bounds(values, ["key"], "x"), expected)


def compute_shortest_distances(start, edges):
    distances, frontier, depth = {}, {start}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        frontier = {
            target for source, target in edges if source in frontier
        } - distances.keys()
        depth += 1
    return distances


def test_shortest_paths_follow_deep_chains_shortcuts_and_cycles(spark):
    edges = [(n, n + 1) for n in range(20)]
    edges += [(3, 9), (3, 9), (15, 12), (30, 30), (31, 32), (32, 31)]
    paths = shortest_paths(
        table(spark, {"source": "int", "target": "int"}, [*edges, (None, 1)])
    )
    expected = [
        (source, target, distance)
        for source in range(33)
        for target, distance in compute_shortest_distances(source, edges).items()
        if distance
    ]
    assert_same_rows(paths, expected)


def test_connected_components_handle_long_chains_and_star_graphs(spark, either_join):
    rng = random.Random(2)
    edges = (
        [(n, n + 1) for n in range(60)] + [(100, n) for n in range(101, 140)] + [(7, 7)]
    )
    edges += [tuple(rng.sample(range(200, 260), 2)) for _ in range(30)]
    nodes_by_component = defaultdict(set)
    labels = connected_components(table(spark, {"a": "int", "b": "int"}, edges))
    for node, component in labels.collect():
        nodes_by_component[component].add(node)
    undirected_edges = edges + [(b, a) for a, b in edges]
    expected = {
        frozenset(compute_shortest_distances(a, undirected_edges)) for a, _ in edges
    }
    assert set(map(frozenset, nodes_by_component.values())) == expected
