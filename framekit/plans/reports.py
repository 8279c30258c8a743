"""Report tables over orders and samples: order facts by month, retention, backlog, water quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framekit.functions import dates as D
from framekit.plans.common import TEST_COLUMNS, notes, order_lines, orders, samples, states
from framekit.plans.states import territory_key
from framekit.sources.tables import new_work_dir, read_table
from framekit.sources.versions import add_version, read_parts, versions

ORDER_FACTS = (
    "orderid bigint, order_month date, custid bigint, empid int, num_lines bigint, num_products bigint, units bigint, "
    "revenue decimal(38,4), num_notes bigint, last_note_time timestamp_ntz"
)


def order_facts(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    """One row per order with totals of its lines and notes, of all months or one (its first day).

    Lines and notes are added up before they are joined, so neither multiplies the other.
    """
    in_month = None if month is None else D.month_start("orderdate") == F.lit(month).cast("date")
    o = orders(spark, root, "custid", "empid", "orderdate", where=in_month)
    value = F.col("qty") * F.col("unitprice") * (F.lit(1) - F.col("discount"))
    lines = order_lines(spark, root).groupBy("orderid").agg(
        F.count(F.lit(1)).alias("num_lines"), F.size(F.collect_set("productid")).cast("long").alias("num_products"),
        F.sum("qty").alias("units"), F.sum(value).alias("value"),
    )
    said = notes(spark, root, "orderid", "note_time").groupBy("orderid").agg(F.count(F.lit(1)).alias("num_notes"), F.max("note_time").alias("last_note_time"))
    none = F.lit(0).cast("long")
    return o.join(lines, "orderid", "left").join(said, "orderid", "left").select(
        "orderid", D.month_start("orderdate").alias("order_month"), "custid", "empid",
        *[F.coalesce(c, none).alias(c) for c in ("num_lines", "num_products", "units")],
        F.coalesce(F.round("value", 4), F.lit(0)).cast("decimal(38,4)").alias("revenue"),
        F.coalesce("num_notes", none).alias("num_notes"), "last_note_time",
    )


def order_fact_table(spark: SparkSession, root: str, table_dir: str | None = None, month: str | None = None) -> DataFrame:
    """Write the order facts so that a month can be read alone; with ``month``, replace only that one.

    Each month is a part of the table in its own folder.  A rerun writes new
    folders and a version that lists them in place of the old ones.
    """
    base = table_dir or new_work_dir(spark, "order-facts")
    path = f"{base}/data/{len(versions(spark, base)) + 1:06d}"
    found = order_facts(spark, root, month)
    # The month's folder bears a name of its own, so that the column stays in the files.
    found.withColumn("month", F.col("order_month").cast("string")).repartition("month").write.partitionBy("month").parquet(path)
    months = [r[0] for r in spark.read.parquet(path).select(F.col("month").cast("string")).distinct().collect()]
    earlier = versions(spark, base)
    kept = [part for part in earlier[-1]["parts"] if part["month"] != month] if earlier and month else []
    parts = sorted([*kept, *({"month": m, "data": f"{path}/month={m}"} for m in months)], key=lambda part: part["month"])
    add_version(spark, base, parts)
    return read_parts(spark, parts, ORDER_FACTS)


ORDER_FACT_TABLE_SQL = """
WITH o AS (SELECT DISTINCT orderid, custid, empid, orderdate FROM sales_orders), l AS (SELECT DISTINCT * FROM order_details),
x AS (SELECT orderid, count(*) AS num_lines, count(DISTINCT productid) AS num_products, sum(qty) AS units,
             sum(qty * unitprice * (1 - discount)) AS value FROM l GROUP BY 1),
n AS (SELECT orderid, count(*) AS num_notes, max(note_time) AS last_note_time FROM order_notes GROUP BY 1)
SELECT orderid, CAST(date_trunc('month', orderdate) AS DATE) AS order_month, custid, empid, coalesce(num_lines, 0) AS num_lines,
       coalesce(num_products, 0) AS num_products, coalesce(units, 0) AS units,
       CAST(coalesce(round(value, 4), 0) AS DECIMAL(38,4)) AS revenue, coalesce(num_notes, 0) AS num_notes, last_note_time
FROM o LEFT JOIN x USING (orderid) LEFT JOIN n USING (orderid)"""


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the customers who first ordered in a month, how many order in each month from then on.

    A customer is reduced to the set of their months first; everything after that has at most one row per pair of months.
    """
    feed = read_table(spark, root, "sales_orders", ["custid", "orderdate"])
    months = feed.groupBy("custid").agg(F.collect_set(D.month_start("orderdate")).alias("months")).withColumn("cohort_month", F.array_min("months"))
    active = months.select("cohort_month", F.explode("months").alias("month")).groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_customers"))
    last = feed.agg(F.max(D.month_start("orderdate")).alias("last"))
    every = months.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size")).crossJoin(F.broadcast(last)).select(
        "cohort_month", "cohort_size", F.explode(F.sequence("cohort_month", "last", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    customers = F.coalesce("active_customers", F.lit(0).cast("long"))
    return every.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "cohort_size",
        customers.alias("active_customers"), (customers / F.col("cohort_size")).alias("retention"),
    )


CUSTOMER_COHORT_RETENTION_SQL = """
WITH o AS (SELECT DISTINCT custid, CAST(date_trunc('month', orderdate) AS DATE) AS m FROM sales_orders),
c AS (SELECT custid, min(m) AS cohort_month FROM o GROUP BY 1), s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
a AS (SELECT cohort_month, m, count(*) AS n FROM o JOIN c USING (custid) GROUP BY 1, 2),
g AS (SELECT cohort_month, cohort_size, CAST(unnest(generate_series(cohort_month, (SELECT max(m) FROM o), INTERVAL 1 MONTH)) AS DATE) AS m FROM s)
SELECT cohort_month, CAST(date_diff('month', cohort_month, g.m) AS INT) AS months_since, cohort_size,
       coalesce(n, 0) AS active_customers, coalesce(n, 0) / cohort_size AS retention
FROM g LEFT JOIN a USING (cohort_month, m)"""


def open_orders_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per shipper and day, the orders still open at its end, how many are overdue, and their freight.

    An order counts on the day it opens and is taken off on the day it ships;
    these changes are added up per day before running totals are taken, so the
    work does not depend on how long orders stay open.
    """
    o = orders(spark, root, "shipperid", "orderdate", "requireddate", "shippeddate", "freight")
    freight, due = F.coalesce("freight", F.lit(0)), F.greatest("orderdate", F.date_add("requireddate", 1))
    late = F.col("shippeddate").isNull() | (due < F.col("shippeddate"))

    def change(day: F.Column, orders: int, overdue: int) -> F.Column:
        return F.struct(day.alias("day"), F.lit(orders).alias("opened"), F.lit(overdue).alias("overdue"), (freight * orders).alias("freight"))

    changes = F.array(
        change(F.col("orderdate"), 1, 0), change(F.col("shippeddate"), -1, 0),
        F.when(late, change(due, 0, 1)), F.when(late, change(F.col("shippeddate"), 0, -1)),
    )
    was_open = F.col("shippeddate").isNull() | (F.col("shippeddate") > F.col("orderdate"))
    per_day = (
        o.where(was_open).select("shipperid", F.explode(F.filter(changes, lambda c: c["day"].isNotNull())).alias("c"))
        .groupBy("shipperid", "c.day").agg(*[F.sum(f"c.{c}").alias(c) for c in ("opened", "overdue", "freight")])
    )
    feed = read_table(spark, root, "sales_orders", ["shipperid", "orderdate"])
    days = feed.agg(F.min("orderdate").alias("first"), F.max("orderdate").alias("last"))
    grid = feed.select("shipperid").distinct().crossJoin(F.broadcast(days)).select(
        "shipperid", F.explode(F.expr("sequence(first, last, INTERVAL 1 DAY)")).alias("day")
    )
    so_far = Window.partitionBy("shipperid").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    return grid.join(per_day, ["shipperid", "day"], "left").select(
        "shipperid", "day", total("opened").cast("long").alias("open_orders"), total("overdue").cast("long").alias("overdue_orders"),
        total("freight").cast("decimal(38,4)").alias("open_freight"),
    )


OPEN_ORDERS_DAILY_SQL = """
WITH o AS (SELECT DISTINCT orderid, shipperid, orderdate, requireddate, shippeddate, freight FROM sales_orders),
g AS (SELECT shipperid, CAST(unnest(generate_series((SELECT min(orderdate) FROM o), (SELECT max(orderdate) FROM o), INTERVAL 1 DAY)) AS DATE) AS day
      FROM (SELECT DISTINCT shipperid FROM o))
SELECT g.shipperid, day, count(orderid) AS open_orders, count(orderid) FILTER (requireddate < day) AS overdue_orders,
       CAST(coalesce(sum(freight), 0) AS DECIMAL(38,4)) AS open_freight
FROM g LEFT JOIN o ON o.shipperid = g.shipperid AND orderdate <= day AND (shippeddate IS NULL OR shippeddate > day) GROUP BY 1, 2"""


def water_quality_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Monthly water quality by territory, state and basin, with subtotals and each month's total.

    Samples are added up per basin and month first; places and subtotals only see those rows.
    """
    results = F.filter(F.array(*TEST_COLUMNS), lambda x: x.isNotNull())
    per_basin = (
        samples(spark, root, "basin_id", "sample_time", *TEST_COLUMNS)
        .select("basin_id", D.month_start("sample_time").alias("month_start"), results.alias("results"))
        .groupBy("month_start", "basin_id").agg(
            F.count(F.lit(1)).alias("samples"), F.sum(F.size("results")).alias("results"),
            F.sum(F.aggregate("results", F.lit(0.0), lambda a, b: a + b)).alias("total"),
            F.max(F.array_max("results")).alias("high"), F.min(F.array_min("results")).alias("low"),
        )
    )
    placed = (
        per_basin.join(read_table(spark, root, "basins", ["basin_id", "state_code"]), "basin_id", "left")
        .join(states(spark, root).select("state_code", territory_key("sales_territory").alias("territory_key")), "state_code", "left")
    )
    places = ["territory_key", "state_code", "basin_id"]
    sets = [["month_start", *places[:i]] for i in range(len(places) + 1)]
    # Bits of the grouping id are set for the places that a row adds up.
    level = F.element_at(F.array(*map(F.lit, ("basin", "state", None, "territory", None, None, None, "all"))), (F.grouping_id() + 1).cast("int"))
    return placed.groupingSets(sets, "month_start", *places).agg(
        level.alias("level"), F.sum("samples").alias("num_samples"), F.sum("results").alias("num_results"),
        F.try_divide(F.sum("total"), F.sum("results")).alias("mean_result"), F.min("low").alias("lowest"), F.max("high").alias("highest"),
    ).select("month_start", "level", *places, "num_samples", "num_results", "mean_result", "lowest", "highest")


WATER_QUALITY_ROLLUP_SQL = r"""
WITH w AS (SELECT DISTINCT * FROM water_samples),
r AS (SELECT CAST(date_trunc('month', sample_time) AS DATE) AS month_start, w.basin_id, b.state_code,
             lower(regexp_replace(sales_territory, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) AS territory_key,
             list_filter([browning_test, richter_test, kelvin_test, harris_test, patel_test], lambda x: x IS NOT NULL) AS v
      FROM w LEFT JOIN basins b USING (basin_id) LEFT JOIN states s ON s.state_code = b.state_code)
SELECT month_start, CASE grouping(territory_key, state_code, basin_id) WHEN 7 THEN 'all' WHEN 3 THEN 'territory' WHEN 1 THEN 'state' ELSE 'basin' END AS level,
       territory_key, state_code, basin_id, count(*) AS num_samples, CAST(sum(len(v)) AS BIGINT) AS num_results,
       sum(list_sum(v)) / nullif(sum(len(v)), 0) AS mean_result, min(list_min(v)) AS lowest, max(list_max(v)) AS highest
FROM r GROUP BY GROUPING SETS ((month_start), (month_start, territory_key), (month_start, territory_key, state_code),
                               (month_start, territory_key, state_code, basin_id))"""
