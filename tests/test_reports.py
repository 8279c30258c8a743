"""Report tables and exports against SQL, and their reruns."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from framekit.plans import reports as R
from framekit.plans.exports import export_changes, load_layouts
from framekit.sources.versions import versions
from tests.compare import assert_same

CASES = [
    (R.order_fact_table, R.ORDER_FACT_TABLE_SQL), (R.customer_cohort_retention, R.CUSTOMER_COHORT_RETENTION_SQL),
    (R.open_orders_daily, R.OPEN_ORDERS_DAILY_SQL), (R.water_quality_rollup, R.WATER_QUALITY_ROLLUP_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, dataset, job, sql):
    root = f"{data_dir.rstrip('/')}/{dataset}"
    assert_same(job(spark, root), root, sql)


def test_one_month_is_replaced(spark, data_dir, tmp_path):
    """The orders of one month are gone from the second feed; a rerun of that month leaves all others."""
    root, base, less = f"{data_dir.rstrip('/')}/sf0.001", str(tmp_path / "facts"), tmp_path / "feed"
    before = R.order_fact_table(spark, root, base).collect()
    month = before[0].order_month
    for table in ("order_details", "order_notes"):
        spark.read.parquet(f"{root}/{table}.parquet").limit(0).write.parquet(f"{less}/{table}.parquet")
    spark.read.parquet(f"{root}/sales_orders.parquet").where(F.col("orderid") == before[0].orderid).write.parquet(f"{less}/sales_orders.parquet")
    after = R.order_fact_table(spark, str(less), base, month=str(month)).collect()
    others = lambda rows: sorted(r for r in map(str, (r for r in rows if r.order_month != month)))
    assert others(after) == others(before)
    assert [(r.orderid, r.num_lines) for r in after if r.order_month == month] == [(before[0].orderid, 0)]
    part = next(p for p in versions(spark, base)[-1]["parts"] if p["month"] == str(month))
    assert spark.read.parquet(part["data"]).count() == 1


def test_layouts_are_matched_by_name(spark, tmp_path):
    schema = spark.createDataFrame([], "id long, note string, paid decimal(9,2), day date").schema
    spark.createDataFrame([(None, 1), ("a", 2), ("a", 2)], "note string, id int").write.parquet(f"{tmp_path}/old")
    spark.createDataFrame([(3, None, None, dt.date(2024, 1, 1))], schema).write.parquet(f"{tmp_path}/new")
    got = load_layouts(spark, [f"{tmp_path}/old", f"{tmp_path}/new"], schema, ["id"], {"paid": 0, "note": "-"})
    assert got.schema == schema
    assert sorted(map(tuple, got.collect())) == [(1, None, 0, None), (2, "a", 0, None), (3, None, None, dt.date(2024, 1, 1))]


def test_changes_treat_null_as_a_value(spark):
    make = lambda rows: spark.createDataFrame(rows, "id long, a string, b int")
    old, new = make([(1, None, 1), (2, None, 2), (3, "x", None), (4, "y", 4)]), make([(1, None, 1), (2, "z", 2), (3, "x", 3), (5, None, None)])
    found = lambda x, y: {tuple(r) for r in export_changes(x, y, "id", ["a"]).collect()}
    assert found(old, new) == {(2, "changed", None, "z"), (3, "changed", "x", "x"), (4, "removed", "y", None), (5, "added", None, None)}
    assert found(old, old) == set()
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert found(new, old) == {(i, swap[c], y, x) for i, c, x, y in found(old, new)}
