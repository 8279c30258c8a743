"""The skew-safe neighbour operator equals the plain window on generated rows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from framekit.operators import sequence as S
from framekit.operators.ordering import with_positions

SPECS = [
    S.lag("v", 1, "lag1"),
    S.lag("v", 3, "lag3"),
    S.lead("v", 1, "lead1"),
    S.lead("v", 2, "lead2"),
    S.prev_nonnull("v", "prev_nn"),
    S.next_nonnull("v", "next_nn"),
    S.running_sum("v", "run"),
]


def rows(seed, n=600):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # One key holds about a third of the rows; values are often NULL; the
        # first order column repeats so ties cross bucket edges.
        k = 7 if rnd.random() < 0.35 else rnd.choice([1, 2, 3, 11, 13])
        t = rnd.randint(0, 40)
        v = None if rnd.random() < 0.4 else rnd.randint(-5, 5)
        out.append((k, t, i, v))
    return out


def plain(df, keys):
    w = Window.partitionBy(*keys).orderBy("t", "id") if keys else Window.orderBy("t", "id")
    return df.select(
        "k", "t", "id", "v",
        F.lag("v", 1).over(w).alias("lag1"), F.lag("v", 3).over(w).alias("lag3"),
        F.lead("v", 1).over(w).alias("lead1"), F.lead("v", 2).over(w).alias("lead2"),
        F.last("v", True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("prev_nn"),
        F.first("v", True).over(w.rowsBetween(1, Window.unboundedFollowing)).alias("next_nn"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
    )


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("keys", [["k"], []])
@pytest.mark.parametrize("max_rows", [5, 40, 10_000])
def test_matches_plain_window(spark, seed, keys, max_rows):
    df = spark.createDataFrame(rows(seed), "k int, t int, id int, v int")
    got = S.neighbours(df, keys, ["t", "id"], SPECS, max_rows_per_task=max_rows)
    cols = ["k", "t", "id", "v", "lag1", "lag3", "lead1", "lead2", "prev_nn", "next_nn", "run"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(tuple(r) for r in plain(df, keys).collect())


def test_many_rows_of_one_time_and_many_large_keys(spark):
    """All rows share the first order column, and every one of twenty keys is above the limit."""
    df = spark.createDataFrame([(i % 20 or None, 5, i, i % 7 or None) for i in range(4000)], "k int, t int, id int, v int")
    got = S.neighbours(df, ["k"], ["t", "id"], SPECS, max_rows_per_task=50)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, plain(df, ["k"]).collect()))


@pytest.mark.parametrize("max_rows", [10, 10_000])
def test_no_window_reaches_to_the_end(spark, max_rows):
    """Such a frame is scanned anew for every row, so its time grows with the square of a key's rows."""
    df = spark.createDataFrame(rows(4), "k int, t int, id int, v int")
    plan = S.neighbours(df, ["k"], ["t", "id"], SPECS, max_rows)._jdf.queryExecution().optimizedPlan().toString()
    assert "unboundedpreceding$()" in plan and "unboundedfollowing$()" not in plan.replace("unboundedpreceding$(), unboundedfollowing$()", "")


def test_ranges_split_ties_and_stay_few(spark):
    df = spark.createDataFrame([(0 if i < 3000 else i % 20, 5, i) for i in range(4000)], "k int, t int, id int")
    sizes = S.in_ranges(df, ["k", "t", "id"], 80).groupBy("k", "_bucket").count().collect()
    assert max(r["count"] for r in sizes) < 200
    assert len(sizes) <= 80 + 20


def test_several_key_columns(spark):
    df = spark.createDataFrame([(i % 2, None if i % 3 else 1, i) for i in range(300)], "a int, b int, id int")
    got = S.neighbours(df, ["a", "b"], ["id"], [S.lag("id")], max_rows_per_task=20)
    want = df.withColumn("id_lag1", F.lag("id").over(Window.partitionBy("a", "b").orderBy("id")))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_positions_are_gap_free_and_ordered(spark):
    df = spark.createDataFrame([(r[0], r[1], r[2]) for r in rows(5, 300)], "k int, t int, id int")
    got = with_positions(df, [F.col("t").desc(), F.col("id")], partitions=7).collect()
    got.sort(key=lambda r: r["position"])
    assert [r["position"] for r in got] == list(range(1, 301))
    assert [(r["t"], r["id"]) for r in got] == sorted([(r["t"], r["id"]) for r in got], key=lambda x: (-x[0], x[1]))


@pytest.mark.parametrize("partitions", [3, 17])
def test_results_do_not_depend_on_partition_count(spark, data_dir, partitions):
    from framekit.plans import order_sequences, orders

    root = f"{data_dir.rstrip('/')}/sf0.001"
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        base_sort = [tuple(r) for r in orders.sort_orders(spark, root).collect()]
        base_nb = sorted(tuple(r) for r in order_sequences.customer_order_neighbors(spark, root, max_rows_per_task=9).collect())
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        assert [tuple(r) for r in orders.sort_orders(spark, root).collect()] == base_sort
        got = sorted(tuple(r) for r in order_sequences.customer_order_neighbors(spark, root, max_rows_per_task=9).collect())
        assert got == base_nb
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_sorted_orders_come_back_in_position_order(spark, data_dir):
    from framekit.plans import orders

    root = f"{data_dir.rstrip('/')}/sf0.01"
    got = [r["position"] for r in orders.sort_orders(spark, root).collect()]
    assert got == list(range(1, len(got) + 1))


@pytest.mark.parametrize("max_rows", [3, 10_000])
def test_fill_gaps_matches_python(spark, max_rows):
    import datetime as dt

    from framekit.operators.gaps import fill_gaps

    rnd = random.Random(11)
    base = dt.datetime(2024, 1, 1)
    observed = {}
    for k in [1, 2, 3, 7]:
        hours = sorted(rnd.sample(range(0, 60), 1 if k == 3 else rnd.randint(4, 25)))
        for h in hours:
            # Some observed hours carry no value, so the carry must skip them.
            observed[(k, h)] = (rnd.randint(1, 9), None if rnd.random() < 0.3 else float(rnd.randint(0, 50)))
    rows = [(k, base + dt.timedelta(hours=h), n, v) for (k, h), (n, v) in observed.items()]
    df = spark.createDataFrame(rows, "k int, t timestamp_ntz, n int, v double")
    got = fill_gaps(df, ["k"], "t", "hour", ["v"], {"n": 0}, max_rows_per_task=max_rows)
    got = sorted(tuple(r) for r in got.select("k", "t", "n", "v", "v_filled").collect())

    want = []
    for k in sorted({k for k, _ in observed}):
        hs = sorted(h for kk, h in observed if kk == k)
        last = None
        for h in range(hs[0], hs[-1] + 1):
            n, v = observed.get((k, h), (0, None))
            if v is not None:
                last = v
            want.append((k, base + dt.timedelta(hours=h), n, v, v if v is not None else last))
    assert got == sorted(want)
