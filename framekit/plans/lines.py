"""Jobs over the order lines (``order_details``), alone or with the order headers.

Exact repeated lines are merged first.  Windows over lines partition by
``orderid``; an order has a bounded number of lines, so no task holds more
than one order's worth of rows per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framekit.functions import dates as D
from framekit.operators import aggregates as A
from framekit.plans.common import order_lines, orders

_L = "WITH l AS (SELECT DISTINCT * FROM order_details) "

LINE_COLUMNS = ["orderid", "productid", "qty", "unitprice", "discount"]


def line_total() -> F.Column:
    return (F.col("qty") * F.col("unitprice")).cast("decimal(38,4)")


def order_line_windows(spark: SparkSession, root: str) -> DataFrame:
    """Per line: line total, the order's running total, and three-line moving mean,
    minimum, maximum and sample standard deviation, lines ordered by product.

    One base window (order lines by product) with two frames; Spark plans one
    shuffle on ``orderid`` and one sort for all five measures.
    """
    lines = order_lines(spark, root).withColumn("line_total", line_total())
    base = Window.partitionBy("orderid").orderBy(
        *[F.col(c).asc_nulls_first() for c in ["productid", "qty", "unitprice", "discount"]]
    )
    running = base.rowsBetween(Window.unboundedPreceding, 0)
    last3 = base.rowsBetween(-2, 0)
    t = F.col("line_total")
    return lines.select(
        *LINE_COLUMNS,
        "line_total",
        F.sum(t).over(running).cast("decimal(38,4)").alias("running_total"),
        # The exact sum divided as a double: a mean of decimals is cut to eight places.
        F.try_divide(F.sum(t).over(last3).cast("double"), F.count(t).over(last3)).alias("moving_avg3"),
        F.min(t).over(last3).cast("decimal(38,4)").alias("min3"),
        F.max(t).over(last3).cast("decimal(38,4)").alias("max3"),
        F.stddev_samp(t.cast("double")).over(last3).alias("stdev3"),
    )


ORDER_LINE_WINDOWS_SQL = _L + """
SELECT orderid, productid, qty, unitprice, discount, CAST(qty * unitprice AS DECIMAL(38,4)) AS line_total,
       CAST(sum(qty * unitprice) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS running_total,
       CAST(avg(qty * unitprice) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE) AS moving_avg3,
       CAST(min(qty * unitprice) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS min3,
       CAST(max(qty * unitprice) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS max3,
       stddev_samp(CAST(qty * unitprice AS DOUBLE)) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS stdev3
FROM l WINDOW w AS (PARTITION BY orderid ORDER BY productid NULLS FIRST, qty NULLS FIRST, unitprice NULLS FIRST, discount NULLS FIRST)"""


def order_lines_lookup(spark: SparkSession, root: str, order_ids: tuple[int, ...] = (10252, 10418)) -> DataFrame:
    """Lines of the orders named in a literal list, with line totals; the list reaches the scan."""
    ids = [int(i) for i in order_ids]
    lines = order_lines(spark, root)
    picked = lines.filter(F.col("orderid").isin(ids)) if ids else lines.limit(0)
    return picked.select(*LINE_COLUMNS, line_total().alias("line_total"))


ORDER_LINES_LOOKUP_SQL = _L + """
SELECT orderid, productid, qty, unitprice, discount, CAST(qty * unitprice AS DECIMAL(38,4)) AS line_total
FROM l WHERE orderid IN (10252, 10418)"""


def order_price_product(spark: SparkSession, root: str) -> DataFrame:
    """Product of each order's unit prices as a double, with the number of lines considered."""
    lines = order_lines(spark, root)
    return lines.groupBy("orderid").agg(
        A.product("unitprice").alias("price_product"), F.count(F.lit(1)).alias("line_count")
    )


ORDER_PRICE_PRODUCT_SQL = _L + """
SELECT orderid, product(CAST(unitprice AS DOUBLE)) AS price_product, count(*) AS line_count FROM l GROUP BY orderid"""


def order_price_log_product(spark: SparkSession, root: str) -> DataFrame:
    """Product of positive unit prices as ``exp(sum(ln))``; NULL and flagged when a price is not positive."""
    lines = order_lines(spark, root)
    return lines.groupBy("orderid").agg(
        A.log_product("unitprice").alias("log_product"), A.any_nonpositive("unitprice").alias("has_nonpositive")
    )


ORDER_PRICE_LOG_PRODUCT_SQL = _L + """
SELECT orderid,
       CASE WHEN coalesce(bool_or(unitprice <= 0), false) THEN NULL ELSE exp(sum(ln(CAST(unitprice AS DOUBLE)))) END AS log_product,
       coalesce(bool_or(unitprice <= 0), false) AS has_nonpositive
FROM l GROUP BY orderid"""


def orphan_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose order never appears in the order table (an anti join on ``orderid``)."""
    lines = order_lines(spark, root)
    ids = orders(spark, root)
    return lines.join(ids, "orderid", "left_anti").select(*LINE_COLUMNS)


ORPHAN_ORDER_LINES_SQL = _L + "SELECT orderid, productid, qty, unitprice, discount FROM l WHERE orderid NOT IN (SELECT orderid FROM sales_orders)"


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Orders, lines and exact discounted revenue per month of order date."""
    o = orders(spark, root, "orderdate").withColumn("month_start", D.month_start("orderdate"))
    lines = order_lines(spark, root)
    value = F.col("qty") * F.col("unitprice") * (F.lit(1) - F.col("discount"))
    per_order = lines.groupBy("orderid").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(value).alias("_value")
    )
    joined = o.join(per_order, "orderid", "left")
    g = joined.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("num_orders"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("num_lines"),
        F.sum("_value").alias("_rev"),
    )
    return g.select(
        "month_start", "num_orders", "num_lines", F.coalesce(F.round("_rev", 4), F.lit(0)).cast("decimal(38,4)").alias("revenue")
    )


MONTHLY_REVENUE_SQL = _L + """, o AS (SELECT DISTINCT orderid, orderdate FROM sales_orders),
x AS (SELECT orderid, count(*) AS n, sum(qty * unitprice * (1 - discount)) AS v FROM l GROUP BY orderid)
SELECT CAST(date_trunc('month', orderdate) AS DATE) AS month_start, count(*) AS num_orders,
       coalesce(sum(n), 0) AS num_lines, CAST(coalesce(round(sum(v), 4), 0) AS DECIMAL(38,4)) AS revenue
FROM o LEFT JOIN x USING (orderid) GROUP BY 1"""


def order_lines_json(spark: SparkSession, root: str) -> DataFrame:
    """Per order, its lines as one JSON array of objects ordered like the line windows
    (productid, qty, unitprice, discount); a NULL price is left out of its object."""
    lines = order_lines(spark, root)
    key = F.struct("productid", "qty", "unitprice", "discount")
    return lines.groupBy("orderid").agg(
        F.count(F.lit(1)).alias("line_count"),
        A.json_rows(F.col("productid"), F.col("qty"), F.col("unitprice"), F.col("discount"), order_by=key).alias("lines_json"),
    )


ORDER_LINES_JSON_SQL = _L + """
SELECT orderid, count(*) AS line_count,
  '[' || string_agg('{"productid":' || productid || ',"qty":' || qty
     || coalesce(',"unitprice":' || CAST(unitprice AS VARCHAR), '') || ',"discount":' || CAST(discount AS VARCHAR) || '}', ','
     ORDER BY productid NULLS FIRST, qty NULLS FIRST, unitprice NULLS FIRST, discount NULLS FIRST) || ']' AS lines_json
FROM l GROUP BY orderid"""
