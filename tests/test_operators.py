"""Surrogate keys and connected components against brute-force versions."""

import random

from pyspark.sql import functions as F

from ledgerflow.operators.components import connected_components
from ledgerflow.operators.ids import ordinals_within, sequential_ids


def test_sequential_ids_do_not_depend_on_partitioning(spark):
    rows = [(random.Random(i).choice("abc"), i % 7, i) for i in range(500)]
    expected = {r: n + 1 for n, r in enumerate(sorted(rows))}
    for parts in (1, 3, 11):
        df = spark.createDataFrame(rows, "g string, k int, i int").repartition(parts)
        got = {(r.g, r.k, r.i): r.id for r in sequential_ids(df, ["g", "k", "i"], "id").collect()}
        assert got == expected


def test_ordinals_within_groups(spark):
    rows = [("x", 3), ("x", 1), ("y", 5), ("x", 2), ("y", 4)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(3)
    got = sorted(tuple(r) for r in ordinals_within(df, ["g"], ["v"], "n").select("g", "v", "n").collect())
    assert got == [("x", 1, 1), ("x", 2, 2), ("x", 3, 3), ("y", 4, 1), ("y", 5, 2)]


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in list(parent):
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    # A long chain, a star around one hot node, a self-loop and scattered pairs.
    edges = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]
    edges += [("hub", f"s{i:03d}") for i in range(40)]
    edges += [("solo", "solo")]
    edges += [(f"r{rng.randrange(50):02d}", f"r{rng.randrange(50):02d}") for _ in range(30)]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _union_find(edges)


def test_components_on_numbers(spark):
    df = spark.createDataFrame([(5, 3), (3, 9), (2, 2), (7, 8)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).select("node", "component").collect()}
    assert got == {5: 3, 3: 3, 9: 3, 2: 2, 7: 7, 8: 7}
    assert connected_components(df).filter(F.col("node") == 2).count() == 1


def test_components_of_a_path_whose_ends_meet_last(spark):
    n = 1000
    edges = spark.createDataFrame([(0, n)] + [(i, i - 1) for i in range(n, 1, -1)] + [(5000, 5000), (None, 7)], "src long, dst long")
    found = connected_components(edges).collect()
    assert len(found) == n + 2
    assert {r.component for r in found if r.node != 5000} == {0}
