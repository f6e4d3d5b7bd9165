"""Compare join, ranking and graph operators with brute force on small- and large-data code paths."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, count_if, lit, repeat, spark_partition_id

from fluidledger.operators.graph import connected_components, resolve_terminal_nodes
from fluidledger.operators.grouping import first_per_key, has_hot_key, most_frequent
from fluidledger.operators.joins import build_lookup, join_lookup
from fluidledger.operators.ranking import ranking_order, with_row_number, top_k
from fluidledger.session import BROADCAST_BYTES
from tests.support.build import make_df
from tests.support.compare import collect_sorted_rows


@pytest.fixture(params=["spark", "spark_at_scale"])
def session(request):
    return request.getfixturevalue(request.param)


def make_skewed_df(session, row_count=300_000):
    return session.range(row_count).selectExpr(
        "id AS row_no", "if(id % 3 = 0, -1, id div 30) AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_nested_loop_join(session, how):
    rows = [
        (i * 700 - 9000, key) for i, key in enumerate(["a", "a", None, "b", "c"] * 60)
    ]
    lookup = [("a", 1), ("b", 2), ("b", 3), (None, 4), ("unused", 5)]
    matches = {row: [value for key, value in lookup if key == row[1]] for row in rows}
    expected = {
        "left": [(*row, value) for row in rows for value in matches[row] or [None]],
        "inner": [(*row, value) for row in rows for value in matches[row]],
        "left_semi": [row for row in rows if matches[row]],
        "left_anti": [row for row in rows if not matches[row]],
    }
    left_df = make_df(session, "row_no bigint, key string", rows)
    right_df = make_df(session, "key string, value int", lookup)
    assert (
        collect_sorted_rows(join_lookup(left_df, right_df, ["key"], how))
        == expected[how]
    )


def test_lookup_join_spreads_hot_key_across_partitions(spark_at_scale):
    lookup_df = spark_at_scale.range(-1, 10_000).selectExpr(
        "id AS key", "id * 2 AS value"
    )
    joined_df = join_lookup(make_skewed_df(spark_at_scale), lookup_df, ["key"])
    by_partition = joined_df.groupBy(spark_partition_id())
    hot_key_counts = by_partition.agg(count_if(col("value") == -2)).collect()
    assert sum(count for _, count in hot_key_counts) == 100_000
    assert max(count for _, count in hot_key_counts) < 55_000


def test_broadcast_threshold_uses_uncompressed_lookup_size(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES, 1_000_000)
    keys_df = session.range(1000)
    assert build_lookup(keys_df).small
    assert not build_lookup(keys_df.withColumn("note", repeat(lit("x"), 2000))).small


def test_detects_hot_keys(spark):
    assert has_hot_key(make_skewed_df(spark), "key")
    assert not has_hot_key(make_skewed_df(spark).filter("key >= 0"), "key")
    assert not has_hot_key(make_skewed_df(spark, 0), "key")


def test_first_per_key_returns_entire_row_including_nulls(spark):
    df = make_df(
        spark,
        "key string, row_no int, value string",
        [("a", 9, "late"), ("a", 2, None)],
    )
    assert collect_sorted_rows(first_per_key(df, ["key"])) == [("a", 2, None)]


def test_most_frequent_ignores_nulls_and_breaks_ties_by_code_point(spark):
    value_counts = [(1, "b", 2), (1, "Z", 2), (1, "A", 1), (1, None, 9), (2, None, 1)]
    counts_df = make_df(spark, "key int, value string, votes int", value_counts)
    assert collect_sorted_rows(
        counts_df.groupBy("key").agg(most_frequent("value", "votes"))
    ) == [(1, "Z"), (2, None)]


@pytest.mark.parametrize("by", [[], ["kind"]])
def test_row_number_and_top_k_match_sort_order(session, by):
    rng = random.Random(2)
    rows = [
        (rng.choice(["x", "x", "y", None]), rng.randrange(5), f"n{n}")
        for n in range(400)
    ]
    expected = {}
    for kind in {row[0] for row in rows} if by else [None]:
        group = sorted(
            (-size, name) for row_kind, size, name in rows if row_kind == kind or not by
        )
        expected |= {name: rank for rank, (_, name) in enumerate(group, 1)}
    df = make_df(session, "kind string, size int, name string", rows)
    order = ranking_order("size", "name")
    assert (
        dict(
            collect_sorted_rows(
                with_row_number(df, "place", order, by), "name", "place"
            )
        )
        == expected
    )
    expected_top_k = {name: rank for name, rank in expected.items() if rank <= 3}
    assert (
        dict(collect_sorted_rows(top_k(df, 3, order, by), "name", "rank"))
        == expected_top_k
    )


def test_connected_components_match_naive_set_merging(spark):
    rng = random.Random(3)
    chain = rng.sample(range(200), 200)
    edges = (
        list(zip(chain, chain[1:]))
        + [(999, n) for n in range(200, 300)]
        + [(5, 5), (998, 998)]
    )
    edges += [(rng.randrange(300, 600), rng.randrange(300, 600)) for _ in range(180)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_sorted_rows(connected_components(make_df(spark, "a int, b int", edges)))
        == expected
    )


def resolve_chain(links, node):
    visited = []
    while node in links and node not in visited:
        visited.append(node)
        node = links[node]
    return (
        (min(visited[visited.index(node) :]), None)
        if node in visited
        else (node, len(visited))
    )


@pytest.mark.parametrize(
    "links",
    [
        {n: n + 1 for n in range(70)},
        {n + 1: n for n in range(33)},
        {n: n + 1 for n in range(40)} | {40: 23},
        {n: random.Random(n).randrange(320) for n in range(300)},
    ],
    ids=["rising chain", "falling chain", "low tail into a cycle", "random"],
)
def test_terminal_nodes_match_sequential_traversal(spark, links):
    terminals_df = resolve_terminal_nodes(
        make_df(spark, "here int, there int", links.items())
    )
    assert collect_sorted_rows(terminals_df) == sorted(
        (node, *resolve_chain(links, node)) for node in links
    )
