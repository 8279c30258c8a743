"""Jobs over the order headers (``sales_orders``).

Each job takes a Spark session and the folder holding the tables and returns a
DataFrame.  The feed resends orders as exact copies, so jobs first reduce it to
one row per ``orderid`` on only the columns they need.  Constants ending in
``_SQL`` state the same result in SQL over the raw tables; the test suite runs
them with DuckDB and compares.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framekit.functions import dates as D
from framekit.functions import text as T
from framekit.operators import aggregates as A
from framekit.operators.ordering import top_n_per_key, with_positions
from framekit.plans.common import orders
from framekit.sources.tables import new_work_dir, read_table, reliable_checkpoint

# Distinct orders, as a prelude for the SQL statements below.
_O = "WITH o AS (SELECT DISTINCT * FROM sales_orders) "


def orders_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Number of orders per calendar month of order date (one-month buckets)."""
    o = orders(spark, root, "orderdate")
    m = o.groupBy(D.date_bucket_months("orderdate", 1).alias("month_start")).agg(F.count(F.lit(1)).alias("num_orders"))
    return m.select(
        "month_start",
        F.year("month_start").alias("order_year"),
        F.month("month_start").alias("order_month"),
        "num_orders",
    )


ORDERS_PER_MONTH_SQL = _O + """
SELECT CAST(date_trunc('month', orderdate) AS DATE) AS month_start,
       year(orderdate) AS order_year, month(orderdate) AS order_month, count(*) AS num_orders
FROM o GROUP BY 1, 2, 3"""


def orders_per_sunday_week(spark: SparkSession, root: str) -> DataFrame:
    """Orders per week, weeks starting on Sunday from the origin 1900-01-07."""
    o = orders(spark, root, "orderdate")
    return o.groupBy(D.sunday_week_start("orderdate").alias("week_start")).agg(F.count(F.lit(1)).alias("num_orders"))


ORDERS_PER_SUNDAY_WEEK_SQL = _O + """
SELECT CAST(orderdate - CAST(((orderdate - DATE '1900-01-07') % 7 + 7) % 7 AS INTEGER) AS DATE) AS week_start,
       count(*) AS num_orders
FROM o GROUP BY 1"""


def orders_by_employee_count(spark: SparkSession, root: str) -> DataFrame:
    """Orders, distinct customers and unshipped orders per employee."""
    o = orders(spark, root, "empid", "custid", "shippeddate")
    return o.groupBy("empid").agg(
        F.count(F.lit(1)).alias("num_orders"),
        F.count_distinct("custid").alias("num_customers"),
        F.count_if(F.col("shippeddate").isNull()).alias("unshipped"),
    )


ORDERS_BY_EMPLOYEE_COUNT_SQL = _O + """
SELECT empid, count(*) AS num_orders, count(DISTINCT custid) AS num_customers,
       count(*) FILTER (WHERE shippeddate IS NULL) AS unshipped
FROM o GROUP BY empid"""


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per customer; huge customers are pre-aggregated in every task."""
    o = orders(spark, root, "custid", "orderdate", "freight", "empid", "shippeddate")
    return o.groupBy("custid").agg(
        F.min("orderdate").alias("first_order"),
        F.max("orderdate").alias("last_order"),
        F.count(F.lit(1)).alias("num_orders"),
        F.coalesce(F.sum("freight"), F.lit(0)).cast("decimal(38,4)").alias("total_freight"),
        F.count_distinct("empid").alias("num_employees"),
        F.count_if(F.col("shippeddate").isNull()).alias("unshipped"),
    )


CUSTOMER_SUMMARY_SQL = _O + """
SELECT custid, min(orderdate) AS first_order, max(orderdate) AS last_order, count(*) AS num_orders,
       CAST(coalesce(sum(freight), 0) AS DECIMAL(38,4)) AS total_freight,
       count(DISTINCT empid) AS num_employees, count(*) FILTER (WHERE shippeddate IS NULL) AS unshipped
FROM o GROUP BY custid"""


def approx_distinct_customers_per_month(spark: SparkSession, root: str, sketch_bits: int = 17) -> DataFrame:
    """Estimated distinct ordering customers per month.

    Each month gets one HyperLogLog sketch of 2 ** ``sketch_bits`` registers,
    merged across tasks; its standard error is about 0.3 percent.
    """
    o = orders(spark, root, "orderdate", "custid").withColumn("month_start", D.month_start("orderdate"))
    return o.groupBy("month_start").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("custid", sketch_bits)).alias("approx_customers"), F.count(F.lit(1)).alias("num_orders")
    )


def monthly_order_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free months from the first to the last order month, zero-filled, with a running total.

    The calendar holds one row per month of the data's time span, so its size
    depends on the span, not on the number of orders.
    """
    o = orders(spark, root, "orderdate", "shippeddate").withColumn("month_start", D.month_start("orderdate"))
    # One row per month: materialised once for the span and the zero-filling join.
    counts = reliable_checkpoint(
        o.groupBy("month_start").agg(F.count(F.lit(1)).alias("num_orders"), F.count("shippeddate").alias("shipped_orders"))
    )
    span = counts.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    cal = months.join(counts, "month_start", "left").select(
        "month_start",
        F.coalesce("num_orders", F.lit(0)).alias("num_orders"),
        F.coalesce("shipped_orders", F.lit(0)).alias("shipped_orders"),
    )
    w = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    return cal.withColumn("cumulative_orders", F.sum("num_orders").over(w).cast("long"))


MONTHLY_ORDER_CALENDAR_SQL = _O + """,
c AS (SELECT CAST(date_trunc('month', orderdate) AS DATE) AS m, count(*) AS n, count(shippeddate) AS s FROM o GROUP BY 1),
c2 AS (SELECT CAST(min(m) AS TIMESTAMP) AS lo, CAST(max(m) AS TIMESTAMP) AS hi FROM c),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS m FROM c2)
SELECT cal.m AS month_start, coalesce(n, 0) AS num_orders, coalesce(s, 0) AS shipped_orders,
       sum(coalesce(n, 0)) OVER (ORDER BY cal.m) AS cumulative_orders
FROM cal LEFT JOIN c ON c.m = cal.m"""


def employee_monthly_running_freight(spark: SparkSession, root: str) -> DataFrame:
    """Per employee and month: freight total and its running total over the employee's months.

    The running window runs after the monthly aggregate, over one row per
    employee and month.
    """
    o = orders(spark, root, "empid", "orderdate", "freight")
    m = o.groupBy("empid", D.month_start("orderdate").alias("month_start")).agg(
        F.count(F.lit(1)).alias("month_orders"),
        F.coalesce(F.sum("freight"), F.lit(0)).cast("decimal(38,4)").alias("month_freight"),
    )
    w = Window.partitionBy("empid").orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    return m.withColumn("running_freight", F.sum("month_freight").over(w).cast("decimal(38,4)"))


EMPLOYEE_MONTHLY_RUNNING_FREIGHT_SQL = _O + """,
m AS (SELECT empid, CAST(date_trunc('month', orderdate) AS DATE) AS month_start, count(*) AS month_orders,
             CAST(coalesce(sum(freight), 0) AS DECIMAL(38,4)) AS month_freight FROM o GROUP BY 1, 2)
SELECT *, CAST(sum(month_freight) OVER (PARTITION BY empid ORDER BY month_start) AS DECIMAL(38,4)) AS running_freight FROM m"""


def late_shipments_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Per Sunday week of order date: on-time, late and unshipped orders, and mean days to ship."""
    o = orders(spark, root, "orderdate", "requireddate", "shippeddate")
    days = F.datediff("shippeddate", "orderdate")
    return o.groupBy(D.sunday_week_start("orderdate").alias("week_start")).agg(
        F.count(F.lit(1)).alias("num_orders"),
        F.count_if(F.col("shippeddate") <= F.col("requireddate")).alias("on_time"),
        F.count_if(F.col("shippeddate") > F.col("requireddate")).alias("shipped_late"),
        F.count_if(F.col("shippeddate").isNull()).alias("unshipped"),
        F.avg(days.cast("double")).alias("avg_days_to_ship"),
    )


LATE_SHIPMENTS_BY_WEEK_SQL = _O + """
SELECT CAST(orderdate - CAST(((orderdate - DATE '1900-01-07') % 7 + 7) % 7 AS INTEGER) AS DATE) AS week_start,
       count(*) AS num_orders,
       count(*) FILTER (WHERE shippeddate <= requireddate) AS on_time,
       count(*) FILTER (WHERE shippeddate > requireddate) AS shipped_late,
       count(*) FILTER (WHERE shippeddate IS NULL) AS unshipped,
       avg(CAST(shippeddate - orderdate AS DOUBLE)) AS avg_days_to_ship
FROM o GROUP BY 1"""


def freight_percentiles_by_employee(spark: SparkSession, root: str) -> DataFrame:
    """Approximate interpolated freight quartiles, median, 95th and 99th percentiles per employee."""
    o = orders(spark, root, "empid", "freight")
    grid, n = A.percentile_cont_parts("freight")
    g = o.groupBy("empid").agg(grid.alias("_grid"), n.alias("_n"))
    names = {
        "lower_quartile": 0.25,
        "median_freight": 0.5,
        "upper_quartile": 0.75,
        "percentile_95": 0.95,
        "percentile_99": 0.99,
    }
    return g.select(
        "empid", *[A.percentile_cont_from_parts("_grid", "_n", p).alias(k) for k, p in names.items()]
    )


def freight_percentile_disc(spark: SparkSession, root: str) -> DataFrame:
    """Approximate discrete median and 90th percentile of freight per employee (observed values)."""
    o = orders(spark, root, "empid", "freight")
    g = o.groupBy("empid").agg(A.percentile_disc("freight", [0.5, 0.9]).alias("_p"))
    return g.select(
        "empid",
        F.col("_p")[0].cast("decimal(19,4)").alias("median_disc"),
        F.col("_p")[1].cast("decimal(19,4)").alias("p90_disc"),
    )


def shipping_delay_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days to ship per shipper."""
    o = orders(spark, root, "shipperid", "orderdate", "shippeddate", where=F.col("shippeddate").isNotNull())
    g = o.groupBy("shipperid").agg(
        F.count(F.lit(1)).alias("shipped_orders"),
        A.percentile_disc(F.datediff("shippeddate", "orderdate"), [0.5, 0.9, 0.99]).alias("_p"),
    )
    return g.select(
        "shipperid",
        "shipped_orders",
        *[F.col("_p")[i].cast("int").alias(n) for i, n in enumerate(["p50_days", "p90_days", "p99_days"])],
    )


def latest_order_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's most recent order (latest date, then largest id) and order count.

    Picking by the largest (orderdate, orderid) pair is a partial aggregate,
    so a customer with a third of all orders is reduced in every task first.
    """
    o = orders(spark, root, "custid", "orderdate", "freight")
    g = o.groupBy("custid").agg(
        F.max(F.struct("orderdate", "orderid", "freight")).alias("_pick"),
        F.count(F.lit(1)).alias("order_count"),
    )
    return g.select(
        "custid",
        F.col("_pick.orderid").alias("orderid"),
        F.col("_pick.orderdate").alias("orderdate"),
        F.col("_pick.freight").alias("freight"),
        "order_count",
    )


LATEST_ORDER_PER_CUSTOMER_SQL = _O + """,
r AS (SELECT *, row_number() OVER (PARTITION BY custid ORDER BY orderdate DESC, orderid DESC) AS rn,
             count(*) OVER (PARTITION BY custid) AS order_count FROM o)
SELECT custid, orderid, orderdate, freight, order_count FROM r WHERE rn = 1"""


def top_freight_per_employee(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """For each employee, the n orders with the highest freight (ties: smaller id first)."""
    o = orders(spark, root, "empid", "freight", where=F.col("freight").isNotNull())
    top = top_n_per_key(o, ["empid"], [F.col("freight").desc(), F.col("orderid").asc()], n)
    return top.select("empid", F.col("rank").cast("int"), "orderid", "freight")


TOP_FREIGHT_PER_EMPLOYEE_SQL = _O + """,
r AS (SELECT empid, orderid, freight, row_number() OVER (PARTITION BY empid ORDER BY freight DESC, orderid) AS rank
      FROM o WHERE freight IS NOT NULL)
SELECT empid, CAST(rank AS INTEGER) AS rank, orderid, freight FROM r WHERE rank <= 3"""


def sort_orders(spark: SparkSession, root: str) -> DataFrame:
    """All orders by country (NULL first), freight descending (NULL last), then id, with positions."""
    o = orders(spark, root, "shipcountry", "freight")
    order = [F.col("shipcountry").asc_nulls_first(), F.col("freight").desc_nulls_last(), F.col("orderid").asc()]
    ranked = with_positions(o, order)
    # Partitions are key ranges in order, so ordering rows within each partition
    # returns the whole table in position order without a second shuffle.
    return ranked.select("position", "orderid", "shipcountry", "freight").sortWithinPartitions("position")


SORT_ORDERS_SQL = _O + """
SELECT row_number() OVER (ORDER BY shipcountry ASC NULLS FIRST, freight DESC NULLS LAST, orderid) AS position,
       orderid, shipcountry, freight FROM o"""


def order_date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Year, month and ``yyyyMMdd`` text of each order date."""
    o = orders(spark, root, "orderdate")
    return o.select(
        "orderid",
        "orderdate",
        F.year("orderdate").alias("order_year"),
        F.month("orderdate").alias("order_month"),
        D.compact_date("orderdate").alias("orderdate_112"),
    )


ORDER_DATE_PARTS_SQL = _O + """
SELECT orderid, orderdate, year(orderdate) AS order_year, month(orderdate) AS order_month,
       strftime(orderdate, '%Y%m%d') AS orderdate_112 FROM o"""


def order_due_dates(spark: SparkSession, root: str, weeks: int = 2, days: int = 10, hours: int = 36) -> DataFrame:
    """Order dates plus fixed weeks and days, entry times plus fixed hours (no zone shifts)."""
    o = orders(spark, root, "orderdate", "entered_at")
    return o.select(
        "orderid",
        "orderdate",
        D.add_units("orderdate", "week", weeks).alias("due_weeks"),
        D.add_units("orderdate", "day", days).alias("due_days"),
        D.add_units("entered_at", "hour", hours).alias("entered_plus_hours"),
    )


ORDER_DUE_DATES_SQL = _O + """
SELECT orderid, orderdate, CAST(orderdate + INTERVAL 14 DAY AS DATE) AS due_weeks,
       CAST(orderdate + INTERVAL 10 DAY AS DATE) AS due_days, entered_at + INTERVAL 36 HOUR AS entered_plus_hours FROM o"""


def days_to_ship(spark: SparkSession, root: str) -> DataFrame:
    """Day and Sunday-week boundaries from order to shipment; hour boundaries from order day to entry."""
    o = orders(spark, root, "orderdate", "shippeddate", "entered_at")
    return o.select(
        "orderid",
        F.datediff("shippeddate", "orderdate").alias("days_to_ship"),
        D.sunday_weeks_between("orderdate", "shippeddate").alias("weeks_to_ship"),
        D.boundaries_crossed("hour", "orderdate", "entered_at").alias("hours_to_entry"),
    )


DAYS_TO_SHIP_SQL = _O + """
SELECT orderid, CAST(shippeddate - orderdate AS INTEGER) AS days_to_ship,
       CAST(floor((shippeddate - DATE '1900-01-07') / 7) - floor((orderdate - DATE '1900-01-07') / 7) AS INTEGER) AS weeks_to_ship,
       CAST(floor(epoch_us(entered_at - CAST(orderdate AS TIMESTAMP)) / 3600000000) AS BIGINT) AS hours_to_entry
FROM o"""


def order_entry_dates(spark: SparkSession, root: str) -> DataFrame:
    """Calendar date of each entry time and its lag behind the order date."""
    o = orders(spark, root, "orderdate", "entered_at")
    entered = F.col("entered_at").cast("date")
    return o.select(
        "orderid",
        "entered_at",
        entered.alias("entered_date"),
        F.datediff(entered, F.col("orderdate")).alias("entry_lag_days"),
    )


ORDER_ENTRY_DATES_SQL = _O + """
SELECT orderid, entered_at, CAST(entered_at AS DATE) AS entered_date,
       CAST(CAST(entered_at AS DATE) - orderdate AS INTEGER) AS entry_lag_days FROM o"""


def current_date_stamp(spark: SparkSession, root: str) -> DataFrame:
    """Stamp every order with the run's current local date, local time and UTC time.

    The three values are read once per query, so every row carries the same ones.
    """
    o = orders(spark, root)
    now = F.current_timestamp()
    return o.select(
        "orderid",
        F.current_date().alias("stamped_on"),
        now.cast("timestamp_ntz").alias("stamped_local"),
        D.utc_clock(now).alias("stamped_utc"),
    )


def order_messages(spark: SparkSession, root: str, empid: int = 6, after: str = "2022-01-01") -> DataFrame:
    """A filled message for one employee's orders placed after a date."""
    picked = orders(
        spark, root, "empid", "orderdate", "shipcity", "shipcountry",
        where=(F.col("empid") == empid) & (F.col("orderdate") > F.lit(dt.date.fromisoformat(after))),
    )
    msg = T.format_message(
        "Employee %i received order %i on %s, going to %s, %s",
        "empid",
        "orderid",
        D.compact_date("orderdate"),
        "shipcity",
        "shipcountry",
    )
    return picked.select("orderid", msg.alias("msg"))


ORDER_MESSAGES_SQL = _O + """
SELECT orderid, 'Employee ' || empid || ' received order ' || orderid || ' on ' || strftime(orderdate, '%Y%m%d')
       || ', going to ' || coalesce(shipcity, '(null)') || ', ' || coalesce(shipcountry, '(null)') AS msg
FROM o WHERE empid = 6 AND orderdate > DATE '2022-01-01'"""


def orders_by_shipped_date(spark: SparkSession, root: str, empid: int = 6, shipped_on: dt.date | None = None) -> DataFrame:
    """One employee's orders whose shipped date is not distinct from a typed parameter.

    A NULL parameter finds the unshipped orders; the NULL-safe comparison is
    pushed to the Parquet scan.
    """
    p = F.lit(shipped_on).cast("date")
    o = orders(
        spark, root, "orderdate", "shippeddate", "custid",
        where=(F.col("empid") == empid) & F.col("shippeddate").eqNullSafe(p),
    )
    return o.select("orderid", "orderdate", "shippeddate", "custid")


ORDERS_BY_SHIPPED_DATE_SQL = _O + """
SELECT orderid, orderdate, shippeddate, custid FROM o
WHERE empid = 6 AND shippeddate IS NOT DISTINCT FROM CAST(NULL AS DATE)"""


def shipped_off_required_date(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose shipped date is distinct from the required date (NULL-safe)."""
    o = orders(spark, root, "requireddate", "shippeddate", where=~F.col("shippeddate").eqNullSafe(F.col("requireddate")))
    return o.select(
        "orderid", "requireddate", "shippeddate"
    )


SHIPPED_OFF_REQUIRED_DATE_SQL = _O + """
SELECT orderid, requireddate, shippeddate FROM o WHERE shippeddate IS DISTINCT FROM requireddate"""


def ship_destination(spark: SparkSession, root: str) -> DataFrame:
    """City and country joined as ``city, country``; NULL when either is NULL."""
    o = orders(spark, root, "empid", "shipcity", "shipcountry")
    return o.select("orderid", "empid", T.concat_strict("shipcity", F.lit(", "), "shipcountry").alias("destination"))


SHIP_DESTINATION_SQL = _O + "SELECT orderid, empid, shipcity || ', ' || shipcountry AS destination FROM o"


def ship_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labels three ways: NULL-as-empty concatenation, a comma-separated address, a region fallback."""
    o = orders(
        spark, root, "shipname", "shipperid", "freight", "shipregion", "shipaddress", "shipcity",
        "shippostalcode", "shipcountry",
    )
    return o.select(
        "orderid",
        T.concat_skip_nulls("shipname", F.lit(" #"), "shipperid", F.lit(" "), "freight", F.lit(" "), "shipregion").alias("label"),
        T.concat_separator(", ", "shipaddress", "shipcity", "shipregion", "shippostalcode", "shipcountry").alias("address_line"),
        T.replace_null("shipregion", "n/a").alias("region_or_default"),
    )


SHIP_LABELS_SQL = _O + """
SELECT orderid,
       concat(shipname, ' #', shipperid, ' ', CAST(freight AS VARCHAR), ' ', shipregion) AS label,
       concat_ws(', ', shipaddress, shipcity, shipregion, shippostalcode, shipcountry) AS address_line,
       coalesce(shipregion, 'n/a') AS region_or_default FROM o"""


def postal_code_mask(spark: SparkSession, root: str) -> DataFrame:
    """Replace three characters from position two of the postal code with asterisks."""
    o = orders(spark, root, "shippostalcode")
    return o.select("orderid", "shippostalcode", T.splice("shippostalcode", 2, 3, "***").alias("masked_postal"))


POSTAL_CODE_MASK_SQL = _O + """
SELECT orderid, shippostalcode,
       CASE WHEN length(shippostalcode) >= 2 THEN substr(shippostalcode, 1, 1) || '***' || substr(shippostalcode, 5) END AS masked_postal
FROM o"""


def address_replace(spark: SparkSession, root: str, old: str = "Rd.", new: str = "Road") -> DataFrame:
    """Replace every literal occurrence of a road abbreviation in ship addresses."""
    o = orders(spark, root, "shipaddress")
    return o.select("orderid", T.replace_literal("shipaddress", old, new).alias("new_address"))


ADDRESS_REPLACE_SQL = _O + "SELECT orderid, replace(shipaddress, 'Rd.', 'Road') AS new_address FROM o"


def distinct_ship_cities(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ship-city values as stored (NULL is one value), with their order counts."""
    o = orders(spark, root, "shipcity")
    return o.groupBy("shipcity").agg(F.count(F.lit(1)).alias("order_count"))


DISTINCT_SHIP_CITIES_SQL = _O + "SELECT shipcity, count(*) AS order_count FROM o GROUP BY shipcity"


def city_name_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Raw ship-city spellings with a key ignoring case and surrounding or repeated white space."""
    o = orders(spark, root, "shipcity").filter(F.col("shipcity").isNotNull())
    g = o.groupBy("shipcity").agg(F.count(F.lit(1)).alias("order_count"))
    return g.select("shipcity", T.normalize_key("shipcity").alias("city_key"), "order_count")


CITY_NAME_NORMALIZE_SQL = _O + r"""
SELECT shipcity,
       lower(regexp_replace(regexp_replace(shipcity, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g'), '[ \t\n\r\x0B\f]+', ' ', 'g')) AS city_key,
       count(*) AS order_count
FROM o WHERE shipcity IS NOT NULL GROUP BY shipcity"""


def vowel_city_like(spark: SparkSession, root: str, pattern: str = "[AEIOU]%[^AEIOU]") -> DataFrame:
    """Distinct cities matching a case-insensitive wildcard pattern with character classes."""
    cities = read_table(spark, root, "sales_orders", ["shipcity"])
    return cities.filter(T.like_match("shipcity", pattern)).distinct()


def vowel_city_regex(spark: SparkSession, root: str, pattern: str = "^[AEIOU].*[^AEIOU]$") -> DataFrame:
    """Distinct cities matching a regular expression with the case-insensitive flag."""
    cities = read_table(spark, root, "sales_orders", ["shipcity"])
    return cities.filter(T.regex_match("shipcity", "(?s)" + pattern, flags="i")).distinct()


VOWEL_CITY_SQL = """
SELECT DISTINCT shipcity FROM sales_orders
WHERE length(shipcity) >= 2 AND lower(substr(shipcity, 1, 1)) IN ('a', 'e', 'i', 'o', 'u')
  AND lower(substr(shipcity, length(shipcity), 1)) NOT IN ('a', 'e', 'i', 'o', 'u')"""


def employee_order_ids_json(spark: SparkSession, root: str) -> DataFrame:
    """Per employee, a JSON array of all its order ids, ascending."""
    o = orders(spark, root, "empid")
    return o.groupBy("empid").agg(A.json_array_sorted("orderid").alias("order_ids"))


EMPLOYEE_ORDER_IDS_JSON_SQL = _O + """
SELECT empid, '[' || string_agg(CAST(orderid AS VARCHAR), ',' ORDER BY orderid) || ']' AS order_ids FROM o GROUP BY empid"""


def employee_orders_json_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per employee, a JSON array of ``{"orderid":N}`` objects in no set order."""
    o = orders(spark, root, "empid")
    return o.groupBy("empid").agg(A.json_rows(F.col("orderid")).alias("orders_json"))


def customer_orders_json(df: DataFrame) -> DataFrame:
    """One row per customer with the JSON array of its orders, ordered by id."""
    obj = [
        F.col("orderid"),
        F.date_format("orderdate", "yyyy-MM-dd").alias("orderdate"),
        F.date_format("shippeddate", "yyyy-MM-dd").alias("shippeddate"),
        F.col("freight"),
    ]
    return df.groupBy("custid").agg(
        F.count(F.lit(1)).alias("order_count"),
        A.json_rows(*obj, order_by=F.col("orderid")).alias("orders_json"),
    )


def write_json_documents(df: DataFrame, path: str, column: str) -> None:
    """Write one JSON document per row (JSON Lines text files)."""
    df.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)


def customer_orders_json_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Export each customer's orders as one JSON document to a folder and return the rows."""
    path = out_dir or new_work_dir(spark, "customer_orders_json")
    res = customer_orders_json(orders(spark, root, "custid", "orderdate", "shippeddate", "freight"))
    doc = F.concat(
        F.lit('{"custid":'), F.col("custid").cast("string"), F.lit(',"orders":'), F.col("orders_json"), F.lit("}")
    )
    write_json_documents(res.withColumn("doc", doc), path, "doc")
    return res


CUSTOMER_ORDERS_JSON_EXPORT_SQL = _O + """
SELECT custid, count(*) AS order_count,
  '[' || string_agg('{"orderid":' || orderid || ',"orderdate":"' || strftime(orderdate, '%Y-%m-%d') || '"'
     || coalesce(',"shippeddate":"' || strftime(shippeddate, '%Y-%m-%d') || '"', '')
     || coalesce(',"freight":' || CAST(freight AS VARCHAR), '') || '}', ',' ORDER BY orderid) || ']' AS orders_json
FROM o GROUP BY custid"""


def orders_per_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Orders and distinct customers per calendar quarter of order date
    (three-month buckets counted from 1900-01-01)."""
    o = orders(spark, root, "orderdate", "custid")
    return o.groupBy(D.date_bucket_months("orderdate", 3).alias("quarter_start")).agg(
        F.count(F.lit(1)).alias("num_orders"), F.count_distinct("custid").alias("num_customers")
    )


ORDERS_PER_QUARTER_SQL = _O + """
SELECT CAST(date_trunc('quarter', orderdate) AS DATE) AS quarter_start, count(*) AS num_orders,
       count(DISTINCT custid) AS num_customers FROM o GROUP BY 1"""
