import random

import pytest
from pyspark.sql import functions as F

from framekit.operators import graph
from framekit.operators.graph import connected_components, filed_by_pieces, similar_links, similar_pairs


def plain_components(vertices, edges):
    label = {v: v for v in vertices}

    def root(v):
        while label[v] != v:
            label[v] = v = label[label[v]]
        return v

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        label[b] = a
    return {v: root(v) for v in vertices}


def components(spark, vertices, edges):
    edges = spark.createDataFrame(edges, "a long, b long")
    return {r.v: r.component for r in connected_components(spark.createDataFrame([(v,) for v in vertices], "v long"), edges).collect()}


def test_long_chain_is_one_component(spark):
    order = list(range(1000))
    random.Random(3).shuffle(order)
    assert set(components(spark, order, list(zip(order, order[1:]))).values()) == {0}


def test_random_graphs_equal_union_find(spark):
    rng = random.Random(8)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(220)] + [(5, i) for i in range(300, 380)]
    assert components(spark, range(400), edges) == plain_components(range(400), edges)
    assert components(spark, range(3), []) == {0: 0, 1: 1, 2: 2}


def names_with_common_start(count):
    rng = random.Random(5)
    rows = ["san " + "".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 9))) for _ in range(count)]
    return sorted({*rows, *(name[:6] + "x" + name[7:] for name in rows[::3]), *(name[:-1] for name in rows[::4])})


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("block_pairs", [0, 200, 1_000_000])
def test_similar_pairs_equal_all_pairs(spark, block_pairs):
    names = names_with_common_start(120)
    want = {
        (a, b) for a in names for b in names
        if a < b and plain_distance(a, b) <= (m := max(len(a), len(b))) * 20.5 / 100 and 100 * (m - plain_distance(a, b)) / m >= 79.5
    }
    got = similar_pairs(spark.createDataFrame([(n,) for n in names], "name string"), "name", 80, block_pairs)
    assert {tuple(r) for r in got.collect()} == want and len(want) > 40


def test_common_start_is_no_single_block(spark):
    names = names_with_common_start(1500)
    vals = spark.createDataFrame([(n,) for n in names], "s string")

    def largest(block_pairs):
        longer, _ = filed_by_pieces(vals, 80, block_pairs)
        return longer.groupBy("block").count().agg(F.max("count")).first()[0]

    assert largest(1000) * 4 < largest(10**9)


@pytest.mark.parametrize("most", [1_000_000, 50])
def test_links_are_few_and_connect_the_same_names(spark, monkeypatch, most):
    """Names so alike that nearly all pairs are similar, and others."""
    monkeypatch.setattr(graph, "MOST_STRINGS", most)
    alike = [f"saint petersburg am see {i:03d}" for i in range(300)]
    names = alike + names_with_common_start(120)
    df = spark.createDataFrame([(n,) for n in names], "name string")
    pairs, links = ([tuple(r) for r in of(df, "name", 80).collect()] for of in (similar_pairs, similar_links))
    assert plain_components(names, links) == plain_components(names, pairs)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(pairs) > 40_000 and (most < len(names) or len(links) < tasks * len(names))
