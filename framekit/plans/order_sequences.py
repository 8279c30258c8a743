"""Jobs that look at neighbouring orders: lag and lead, as-of lookups, carry-forward.

All of them go through :func:`framekit.operators.sequence.neighbours`, which
splits customers with very many orders (or the whole table, for the
unpartitioned sequence) into bounded buckets instead of sending one customer to
one task.  ``max_rows_per_task`` is exposed so tests can force that path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framekit.operators import aggregates as A
from framekit.operators import gaps as G
from framekit.operators import sequence as S
from framekit.plans.common import orders
from framekit.sources.tables import read_table

_O = "WITH o AS (SELECT DISTINCT * FROM sales_orders) "


def raw_customer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per customer in the raw feed (copies included): an upper bound found
    with one partial aggregate, without deduplicating first."""
    return read_table(spark, root, "sales_orders", ["custid"]).groupBy("custid").count()


def raw_order_rows(spark: SparkSession, root: str) -> int:
    """Rows of the raw feed, copies included (answered from Parquet metadata)."""
    return read_table(spark, root, "sales_orders", ["orderid"]).count()


def customer_order_neighbors(spark: SparkSession, root: str, max_rows_per_task: int = S.DEFAULT_MAX_ROWS_PER_TASK) -> DataFrame:
    """Each order with the customer's previous, second previous, next and second next order ids."""
    o = orders(spark, root, "custid", "orderdate", "empid")
    specs = [
        S.lag("orderid", 1, "prior_orderid"),
        S.lag("orderid", 2, "prior2_orderid"),
        S.lead("orderid", 1, "next_orderid"),
        S.lead("orderid", 2, "next2_orderid"),
    ]
    res = S.neighbours(o, ["custid"], ["orderid"], specs, max_rows_per_task, raw_customer_counts(spark, root))
    return res.select(
        "orderid", "custid", "orderdate", "empid", "prior_orderid", "prior2_orderid", "next_orderid", "next2_orderid"
    )


CUSTOMER_ORDER_NEIGHBORS_SQL = _O + """
SELECT orderid, custid, orderdate, empid,
       lag(orderid, 1) OVER w AS prior_orderid, lag(orderid, 2) OVER w AS prior2_orderid,
       lead(orderid, 1) OVER w AS next_orderid, lead(orderid, 2) OVER w AS next2_orderid
FROM o WINDOW w AS (PARTITION BY custid ORDER BY orderid)"""


def prior_order_asof(spark: SparkSession, root: str, max_rows_per_task: int = S.DEFAULT_MAX_ROWS_PER_TASK) -> DataFrame:
    """Left as-of lookup of each order's latest strictly earlier order of the same customer.

    Both sides are the same order table, so the lookup is the previous row in
    order-id order; the matched order travels as one struct, which keeps its
    NULL fields NULL.
    """
    o = orders(spark, root, "custid", "orderdate", "shippeddate", "freight")
    o = o.withColumn("_prior", F.struct("orderid", "orderdate", "shippeddate", "freight"))
    res = S.neighbours(
        o, ["custid"], ["orderid"], [S.lag("_prior", 1, "_p1"), S.lag("orderid", 2, "prior2_orderid")], max_rows_per_task,
        raw_customer_counts(spark, root),
    )
    return res.select(
        "orderid",
        "custid",
        "orderdate",
        F.col("_p1.orderid").alias("prior_orderid"),
        F.col("_p1.orderdate").alias("prior_orderdate"),
        F.col("_p1.shippeddate").alias("prior_shippeddate"),
        F.col("_p1.freight").alias("prior_freight"),
        "prior2_orderid",
    )


PRIOR_ORDER_ASOF_SQL = _O + """
SELECT orderid, custid, orderdate,
       lag(orderid) OVER w AS prior_orderid, lag(orderdate) OVER w AS prior_orderdate,
       lag(shippeddate) OVER w AS prior_shippeddate, lag(freight) OVER w AS prior_freight,
       lag(orderid, 2) OVER w AS prior2_orderid
FROM o WINDOW w AS (PARTITION BY custid ORDER BY orderid)"""


def customer_order_gaps(spark: SparkSession, root: str, max_rows_per_task: int = S.DEFAULT_MAX_ROWS_PER_TASK) -> DataFrame:
    """Days between each order and the same customer's previous order by order date."""
    o = orders(spark, root, "custid", "orderdate")
    res = S.neighbours(o, ["custid"], ["orderdate", "orderid"], [S.lag("orderdate", 1, "prev_orderdate")], max_rows_per_task,
                       raw_customer_counts(spark, root))
    return res.select(
        "orderid",
        "custid",
        "orderdate",
        "prev_orderdate",
        F.datediff("orderdate", "prev_orderdate").alias("days_since_prev"),
    )


CUSTOMER_ORDER_GAPS_SQL = _O + """
SELECT orderid, custid, orderdate, lag(orderdate) OVER w AS prev_orderdate,
       CAST(orderdate - lag(orderdate) OVER w AS INTEGER) AS days_since_prev
FROM o WINDOW w AS (PARTITION BY custid ORDER BY orderdate, orderid)"""


def next_shipped_date(spark: SparkSession, root: str, max_rows_per_task: int = S.DEFAULT_MAX_ROWS_PER_TASK) -> DataFrame:
    """Each order's next order's shipped date, and the next non-NULL shipped date of later orders."""
    o = orders(spark, root, "custid", "shippeddate")
    specs = [S.lead("shippeddate", 1, "next_shippeddate"), S.next_nonnull("shippeddate", "next_actual_shippeddate")]
    res = S.neighbours(o, ["custid"], ["orderid"], specs, max_rows_per_task, raw_customer_counts(spark, root))
    return res.select("orderid", "custid", "shippeddate", "next_shippeddate", "next_actual_shippeddate")


NEXT_SHIPPED_DATE_SQL = _O + """
SELECT orderid, custid, shippeddate, lead(shippeddate) OVER w AS next_shippeddate,
       first(shippeddate IGNORE NULLS) OVER (PARTITION BY custid ORDER BY orderid ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_actual_shippeddate
FROM o WINDOW w AS (PARTITION BY custid ORDER BY orderid)"""


def shipped_date_carry_forward(spark: SparkSession, root: str, max_rows_per_task: int = S.DEFAULT_MAX_ROWS_PER_TASK) -> DataFrame:
    """Over all orders in id order: previous order's shipped date and the last non-NULL one before."""
    o = orders(spark, root, "empid", "shippeddate")
    specs = [S.lag("shippeddate", 1, "prior_shippeddate"), S.prev_nonnull("shippeddate", "prior_actual_shippeddate")]
    res = S.neighbours(o, [], ["orderid"], specs, max_rows_per_task, total_rows=raw_order_rows(spark, root))
    return res.select("orderid", "empid", "shippeddate", "prior_shippeddate", "prior_actual_shippeddate")


SHIPPED_DATE_CARRY_FORWARD_SQL = _O + """
SELECT orderid, empid, shippeddate, lag(shippeddate) OVER (ORDER BY orderid) AS prior_shippeddate,
       last(shippeddate IGNORE NULLS) OVER (ORDER BY orderid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_actual_shippeddate
FROM o"""


def first_last_shipped(spark: SparkSession, root: str, max_rows_per_task: int = S.DEFAULT_MAX_ROWS_PER_TASK) -> DataFrame:
    """Per order, the first and last non-NULL shipped dates among the customer's orders.

    The pair is a per-customer aggregate (partial in every task) joined back
    on the customer; customers with very many orders are joined against a
    broadcast of their own few aggregate rows, so no task holds all their rows.
    """
    o = orders(spark, root, "custid", "shippeddate")
    shipped = F.when(F.col("shippeddate").isNotNull(), F.struct("orderid", "shippeddate"))
    per_cust = o.groupBy("custid").agg(
        F.min(shipped)["shippeddate"].alias("first_shipped"), F.max(shipped)["shippeddate"].alias("last_shipped")
    )
    joined = A.join_key_aggregate(
        o.select("orderid", "custid"), per_cust, "custid", raw_customer_counts(spark, root), max_rows_per_task
    )
    return joined.select("orderid", "custid", "first_shipped", "last_shipped")


FIRST_LAST_SHIPPED_SQL = _O + """
SELECT orderid, custid,
       first(shippeddate IGNORE NULLS) OVER w AS first_shipped, last(shippeddate IGNORE NULLS) OVER w AS last_shipped
FROM o WINDOW w AS (PARTITION BY custid ORDER BY orderid ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""


def customer_running_freight(spark: SparkSession, root: str, max_rows_per_task: int = S.DEFAULT_MAX_ROWS_PER_TASK) -> DataFrame:
    """Per order, the customer's running freight total and the mean freight of this and the
    two previous orders, in order-id order.

    Both come from the skew-safe neighbour operator (a carried running total
    and two lagged values), so a customer with a third of all orders is split
    across tasks like any hot key.
    """
    o = orders(spark, root, "custid", "freight")
    specs = [S.running_sum("freight", "_run"), S.lag("freight", 1, "_f1"), S.lag("freight", 2, "_f2")]
    res = S.neighbours(o, ["custid"], ["orderid"], specs, max_rows_per_task, raw_customer_counts(spark, root))
    last3 = [F.col("freight"), F.col("_f1"), F.col("_f2")]
    present = sum(F.when(c.isNotNull(), 1).otherwise(0) for c in last3)
    total = sum(F.coalesce(c.cast("double"), F.lit(0.0)) for c in last3)
    return res.select(
        "orderid",
        "custid",
        "freight",
        F.coalesce(F.col("_run"), F.lit(0)).cast("decimal(38,4)").alias("running_freight"),
        F.when(present > 0, total / present).alias("moving_avg3"),
    )


CUSTOMER_RUNNING_FREIGHT_SQL = _O + """
SELECT orderid, custid, freight,
       CAST(coalesce(sum(freight) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DECIMAL(38,4)) AS running_freight,
       avg(CAST(freight AS DOUBLE)) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg3
FROM o WINDOW w AS (PARTITION BY custid ORDER BY orderid)"""


def customer_monthly_freight_filled(
    spark: SparkSession, root: str, max_rows_per_task: int = S.DEFAULT_MAX_ROWS_PER_TASK
) -> DataFrame:
    """Per customer, every month from its first to its last order month with the month's
    order count and freight total, and the last month with orders' total carried forward.

    The monthly aggregate (partial in every task) has one row per customer and
    month with orders; :func:`framekit.operators.gaps.fill_gaps` completes the
    months from those rows alone, splitting very large customers like any hot key.
    """
    o = orders(spark, root, "custid", "orderdate", "freight").withColumn("month_start", F.trunc("orderdate", "month"))
    per_month = o.groupBy("custid", "month_start").agg(
        F.count(F.lit(1)).alias("num_orders"),
        F.coalesce(F.sum("freight"), F.lit(0)).cast("decimal(38,4)").alias("month_freight"),
    )
    full = G.fill_gaps(
        per_month, ["custid"], "month_start", "month", ["month_freight"], {"num_orders": 0},
        raw_customer_counts(spark, root), max_rows_per_task,
    )
    return full.select(
        "custid",
        "month_start",
        F.col("num_orders").cast("long").alias("num_orders"),
        F.coalesce("month_freight", F.lit(0)).cast("decimal(38,4)").alias("month_freight"),
        F.col("month_freight_filled").alias("filled_freight"),
    )


CUSTOMER_MONTHLY_FREIGHT_FILLED_SQL = _O + """,
m AS (SELECT custid, CAST(date_trunc('month', orderdate) AS DATE) AS month_start, count(*) AS n,
             CAST(sum(freight) AS DECIMAL(38,4)) AS f FROM o GROUP BY 1, 2),
sp AS (SELECT custid, min(month_start) AS lo, max(month_start) AS hi FROM m GROUP BY 1),
g AS (SELECT custid, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month_start FROM sp)
SELECT g.custid, g.month_start, coalesce(m.n, 0) AS num_orders, CAST(coalesce(m.f, 0) AS DECIMAL(38,4)) AS month_freight,
       last(CASE WHEN m.n > 0 THEN CAST(coalesce(m.f, 0) AS DECIMAL(38,4)) END IGNORE NULLS)
         OVER (PARTITION BY g.custid ORDER BY g.month_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled_freight
FROM g LEFT JOIN m ON g.custid = m.custid AND g.month_start = m.month_start"""
