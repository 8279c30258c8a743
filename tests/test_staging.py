"""Staging loads against a sequential, row-by-row simulation of the same rules."""

import random
import tempfile

import pyarrow.parquet as pq
import pytest

from framekit.operators import validate
from framekit.plans import staging as SG
from framekit.sources.versions import read_version, versions, write_part
from tests.compare import assert_same


def _width(s):
    return len(s.encode("utf-16-le")) // 2


def _fit(s, w):
    if s is None or _width(s) <= w:
        return s
    t = s.rstrip(" ")
    return t + " " * (w - _width(t)) if _width(t) <= w else s


def _offered(root, target):
    rows = pq.read_table(f"{root}/stage_batches.parquet").to_pylist()
    seen, out = set(), []
    for r in rows:
        if r["target"] == target and (r["batch_id"], r["line_no"]) not in seen:
            seen.add((r["batch_id"], r["line_no"]))
            out.append(r)
    return out


def simulate_keyed(root):
    batches = {}
    for r in _offered(root, "keyed"):
        batches.setdefault(r["batch_id"], []).append(r)
    stored = {}
    for b in sorted(batches):
        lines = batches[b]
        ids = [r["test_id"] for r in lines]
        texts = [_fit(r["some_string"], 72) for r in lines]
        ok = (
            all(i is not None for i in ids)
            and all(t is not None and _width(t) <= 72 for t in texts)
            and len(set(ids)) == len(ids)
            and not any(i in stored for i in ids)
        )
        if ok:
            for r, t in zip(lines, texts):
                stored[r["test_id"]] = (r["test_id"], r["some_id"] if r["some_id"] is not None else 0, t, b)
    return stored


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir.rstrip('/')}/{request.param}"


def test_keyed_load_matches_simulation(spark, root):
    got = {r["test_id"]: tuple(r) for r in SG.keyed_stage_load(spark, root, tempfile.mkdtemp()).collect()}
    assert got == simulate_keyed(root)


def test_keyed_update_matches_simulation(spark, root):
    stored = {k: list(v) + [None] for k, v in simulate_keyed(root).items()}
    updates = sorted(pq.read_table(f"{root}/stage_updates.parquet").to_pylist(), key=lambda u: u["update_id"])
    for u in updates:
        s = _fit(u["new_string"], 72)
        if s is None or _width(s) > 72 or u["test_id"] not in stored:
            continue
        stored[u["test_id"]][2] = s
        stored[u["test_id"]][4] = u["update_id"]
    want = {k: (v[0], v[1], v[2], v[4]) for k, v in stored.items()}
    got = {r["test_id"]: tuple(r) for r in SG.keyed_stage_update(spark, root, tempfile.mkdtemp()).collect()}
    assert got == want


def test_narrow_load_matches_simulation(spark, root):
    batches = {}
    for r in _offered(root, "narrow"):
        batches.setdefault(r["batch_id"], []).append(r)
    want, next_id = [], 1
    for b in sorted(batches):
        lines = sorted(batches[b], key=lambda r: r["line_no"])
        texts = [_fit(r["some_string"], 10) for r in lines]
        if all(t is not None and _width(t) <= 10 for t in texts):
            for r, t in zip(lines, texts):
                want.append((next_id, t, b, r["line_no"]))
                next_id += 1
    got = sorted(tuple(r) for r in SG.narrow_stage_load(spark, root, tempfile.mkdtemp()).collect())
    assert got == want


def test_narrow_load_continues_ids(spark, data_dir):
    root, base = f"{data_dir.rstrip('/')}/sf0.01", tempfile.mkdtemp()
    first = SG.narrow_stage_load(spark, root, base)
    n = first.count()
    both = SG.narrow_stage_load(spark, root, base)
    # The same feed again stores nothing twice.
    assert sorted(both.collect()) == sorted(first.collect()) and n > 0
    assert spark.table("narrow_stage").count() == n


def test_loads_and_updates_repeat_in_one_folder(spark, data_dir):
    root, base = f"{data_dir.rstrip('/')}/sf0.01", tempfile.mkdtemp()
    loaded = sorted(SG.keyed_stage_load(spark, root, base).collect())
    updated = sorted(SG.keyed_stage_update(spark, root, base).collect())
    assert sorted(SG.keyed_stage_update(spark, root, base).collect()) == updated
    assert [r["version"] for r in versions(spark, base)] == [1, 2, 3, 4, 5]
    # Data without a record, as after a stop before it was added, changes nothing.
    write_part(spark.createDataFrame([(-1, 0, "unlisted", None)], SG.UPDATED_SCHEMA), base)
    assert sorted(read_version(spark, base, SG.UPDATED_SCHEMA).collect()) == updated
    assert sorted(read_version(spark, base, SG.KEYED_SCHEMA, version=1).collect()) == loaded


def test_second_load_continues_ids(spark, data_dir):
    root = f"{data_dir.rstrip('/')}/sf0.01"
    rows = SG.narrow_stage_second_load(spark, root).collect()
    assert sorted(r.id for r in rows) == list(range(1, len(rows) + 1))
    assert {r.load_no for r in rows} == {1, 2}
    whole = SG.narrow_stage_load(spark, root).drop("id").collect()
    assert sorted((r.some_string, r.batch_id, r.line_no) for r in rows) == sorted(map(tuple, whole))


def test_violations_explain_every_rejected_batch(spark, data_dir):
    root = f"{data_dir.rstrip('/')}/sf0.1"
    base = tempfile.mkdtemp()
    found = SG.keyed_stage_violations(spark, root, base).collect()
    keys = [(r.batch_id, r.line_no, r.rule) for r in found]
    assert len(set(keys)) == len(keys) and all(r.line_no is not None for r in found)
    offered = {r[0] for r in SG.offered_batches(spark, root, "keyed").select("batch_id").distinct().collect()}
    kept = {r[0] for r in read_version(spark, base, SG.KEYED_SCHEMA).select("batch_id").distinct().collect()}
    assert offered - kept == {r.batch_id for r in found} and "stored_key" in {r.rule for r in found}


def greedy(batches):
    """Rejected batches and the smallest key that an accepted earlier one holds."""
    taken, rejected = set(), {}
    for batch in sorted(batches):
        blocked = taken & batches[batch]
        if blocked:
            rejected[batch] = min(blocked)
        else:
            taken |= batches[batch]
    return rejected


@pytest.mark.parametrize("together", [1_000_000, 10])
def test_conflicts_are_decided_in_batch_order(spark, monkeypatch, together):
    """A chain of a thousand batches, one key that many offer, and random conflicts; also with a task for every connected set."""
    monkeypatch.setattr(validate, "MOST_ROWS_TOGETHER", together)
    rng = random.Random(4)
    batches = {i: {i, i + 1} for i in range(1_000)}
    batches |= {2_000 + i: {-1, 5_000 + i} for i in range(50)}
    batches |= {3_000 + i: {rng.randrange(10_000, 10_200) for _ in range(4)} for i in range(200)}
    rows = spark.createDataFrame([(k, b) for b, keys in batches.items() for k in keys], "test_id long, batch_id long")
    stored = spark.createDataFrame([(0,), (10_005,)], "test_id long")
    found = {r.batch_id: r.test_id for r in validate.resolve_key_conflicts(rows, stored).collect()}
    blocked = {b: min(keys & {0, 10_005}) for b, keys in batches.items() if keys & {0, 10_005}}
    assert found == blocked | greedy({b: keys for b, keys in batches.items() if b not in blocked})


def test_late_batches_give_the_same_rows_as_a_full_load(spark, data_dir):
    """Batches that others depend on arrive after all others were decided, together with new ones."""
    root, early = f"{data_dir.rstrip('/')}/sf0.1", tempfile.mkdtemp()
    feed = spark.read.parquet(f"{root}/stage_batches.parquet")
    whole = {r["test_id"]: tuple(r) for r in SG.keyed_stage_load(spark, root).collect()}
    last = max(r[3] for r in whole.values())
    feed.where(~feed.batch_id.isin(3, 40) & (feed.batch_id < last - 20)).write.parquet(f"{early}/stage_batches.parquet")
    base = tempfile.mkdtemp()
    before = SG.stage_load_restart(spark, early, base).collect()
    stopped = SG.stage_load_restart(spark, root, base, stop_after=1)
    assert {tuple(r) for r in stopped.collect()} == {r for r in whole.values() if r[3] <= max(b.batch_id for b in before)}
    assert {r["test_id"]: tuple(r) for r in SG.stage_load_restart(spark, root, base).collect()} == whole


def test_restart_after_stop_equals_full_load(spark, root):
    base = tempfile.mkdtemp()
    SG.stage_load_restart(spark, root, base, chunks=4, stop_after=1)
    first = SG.current_parts(spark, base)
    assert len(first) == 1
    # A chunk written but never recorded (a stop mid-write) must leave no rows.
    spark.createDataFrame([(999999999, 0, "orphan", 999999999)], SG.KEYED_SCHEMA).write.parquet(f"{base}/data/unrecorded")
    final = SG.stage_load_restart(spark, root, base, chunks=3)
    got = {r["test_id"]: tuple(r) for r in final.collect()}
    assert got == simulate_keyed(root)
    # Running again after completion applies nothing twice.
    again = SG.stage_load_restart(spark, root, base, chunks=3)
    assert again.count() == len(got)


def test_saved_query_text_parameter(spark, data_dir):
    root = f"{data_dir.rstrip('/')}/sf0.01"
    assert_same(SG.saved_query(spark, root), root, SG.SAVED_QUERY_SQL)


def test_drop_if_exists_is_rerunnable(spark, data_dir):
    root = f"{data_dir.rstrip('/')}/sf0.001"
    a = SG.table_drop_if_exists(spark, root).count()
    b = SG.table_drop_if_exists(spark, root).count()
    assert a == b > 0
    SG.drop_if_exists(spark, "no_such_object", "table")
    SG.drop_if_exists(spark, "no_such_object", "view")
    SG.drop_if_exists(spark, "no_such_object", "function")


def test_order_writes(spark, data_dir):
    root = f"{data_dir.rstrip('/')}/sf0.01"
    assert_same(SG.order_dedup(spark, root, tempfile.mkdtemp() + "/o"), root, SG.ORDER_DEDUP_SQL)
    assert_same(SG.sorted_order_copy(spark, root, tempfile.mkdtemp() + "/s"), root, SG.SORTED_ORDER_COPY_SQL)
    assert_same(SG.orders_quarantine(spark, root, tempfile.mkdtemp()), root, SG.ORDERS_QUARANTINE_SQL)
