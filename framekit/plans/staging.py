"""Validated staging loads and order-table writes.

Staged tables are Parquet folders below a table folder, exposed to SQL as a
temporary view of the same name.  A load never overwrites what it reads: it
writes new data, then adds a version to the folder's log and repoints the view,
so it can be stopped or run again at any time.  Dropping a staged table drops its catalog entry; data folders are
never deleted by these jobs.

* ``keyed_stage``: ``test_id`` required key, ``some_id`` defaults to 0,
  ``some_string`` required, at most 72 UTF-16 code units.
* ``narrow_stage``: ``id`` numbered from 1 by 1, ``some_string`` required, at
  most 10 UTF-16 code units.

Trailing spaces beyond the width are cut silently; anything else too wide is
a violation.  Batches are rejected whole.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framekit.operators import validate as V
from framekit.operators.ordering import with_positions
from framekit.plans.common import orders
from framekit.sources.tables import new_work_dir, read_table, reliable_checkpoint
from framekit.sources.versions import add_version, read_parts, versions, write_part

KEYED_WIDTH = 72
NARROW_WIDTH = 10
KEYED_SCHEMA = "test_id bigint, some_id int, some_string string, batch_id bigint"
UPDATED_SCHEMA = "test_id bigint, some_id int, some_string string, last_update_id bigint"
NARROW_SCHEMA = "id bigint, some_string string, batch_id bigint, line_no int"


def drop_if_exists(spark: SparkSession, name: str, kind: str = "table") -> None:
    """Remove a staged table, view or saved query by name; a missing one is no error."""
    kind = kind.lower()
    if kind == "table":
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        if spark.catalog.tableExists(name):
            spark.catalog.dropTempView(name)
    elif kind == "view":
        spark.sql(f"DROP VIEW IF EXISTS {name}")
    elif kind in ("function", "query"):
        spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {name}")
    else:
        raise ValueError(f"unknown object kind {kind!r}")


def publish(df: DataFrame, name: str) -> DataFrame:
    """Point the staged table ``name`` at a stored version."""
    df.createOrReplaceTempView(name)
    return df


def offered_batches(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Rows offered to one staging table; a batch delivered twice counts once."""
    rows = read_table(spark, root, "stage_batches").filter(F.col("target") == target)
    return rows.dropDuplicates(["batch_id", "line_no"])


# ---------------------------------------------------------------- keyed stage


def keyed_candidates(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fitted keyed rows and their row-level violations (missing key or text, too wide,
    key repeated within its batch)."""
    rows = rows.withColumns(
        {
            "some_id": F.coalesce(F.col("some_id"), F.lit(0)),
            "some_string": V.fit_width("some_string", KEYED_WIDTH),
        }
    )
    # Lines without a key are groups of their own, so they do not meet in one task.
    no_key = F.when(F.col("test_id").isNull(), F.col("line_no"))
    dup_count = F.count(F.lit(1)).over(Window.partitionBy("batch_id", "test_id", no_key))
    rows = rows.withColumn("_dups", F.when(F.col("test_id").isNotNull(), dup_count))
    checks = [
        V.violation("test_id", F.col("test_id"), "missing_key", F.col("test_id").isNull()),
        V.violation("some_string", F.col("some_string"), "missing_text", F.col("some_string").isNull()),
        V.violation("some_string", F.col("some_string"), "text_too_long", V.too_wide("some_string", KEYED_WIDTH)),
        V.violation("test_id", F.col("test_id"), "repeated_key", F.col("_dups") > 1),
    ]
    # Checked once and materialised: violations, acceptance and the written
    # table all read these rows, and the batch is never re-read from the feed.
    rows = reliable_checkpoint(V.with_checks(rows, checks).drop("_dups"))
    return rows.drop("_violations"), V.explode_violations(rows)


def accept_keyed(rows: DataFrame, violations: DataFrame, stored_keys: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows of accepted batches, and all violations including every line whose key was stored before."""
    bad = violations.select("batch_id").distinct()
    valid = rows.join(bad, "batch_id", "left_anti")
    conflicts = V.resolve_key_conflicts(valid.select("test_id", "batch_id"), stored_keys)
    accepted = valid.join(conflicts.select("batch_id"), "batch_id", "left_anti")
    owners = accepted.select("test_id", F.col("batch_id").alias("owner"))
    late = rows.join(owners, "test_id").where(F.col("owner") < F.col("batch_id")).drop("owner")
    if stored_keys is not None:
        late = late.unionByName(rows.join(stored_keys.distinct(), "test_id", "left_semi"))
    conflict_rows = late.select(
        "batch_id", "line_no", F.lit("test_id").alias("column"), F.col("test_id").cast("string").alias("value"), F.lit("stored_key").alias("rule")
    )
    table = accepted.select(
        F.col("test_id").cast("bigint"), F.col("some_id").cast("int"), F.col("some_string"), F.col("batch_id").cast("bigint")
    )
    return table, violations.unionByName(conflict_rows)


def keyed_stage_load(spark: SparkSession, root: str, table_dir: str | None = None, name: str = "keyed_stage") -> DataFrame:
    """Load offered batches into the keyed staging table, rejecting whole batches that break a rule.

    Writes the table (declared schema), its violations and a copy sorted by
    ``some_id``, then key, so that rows with the default value share many files;
    returns the table.
    """
    base = table_dir or new_work_dir(spark, name)
    drop_if_exists(spark, name, "table")
    rows, violations = keyed_candidates(offered_batches(spark, root, "keyed"))
    table, all_violations = accept_keyed(rows, violations)
    part = {"data": write_part(table, base)}
    staged = read_parts(spark, [part], KEYED_SCHEMA)
    by_id = f"{base}/by_some_id/{uuid.uuid4().hex}"
    write_sorted_copy(staged, ["some_id", "test_id"], ["some_id", "test_id", "some_string"], by_id)
    add_version(spark, base, [part], violations=write_part(all_violations, base, "violations"), by_some_id=by_id)
    return publish(staged, name)


def keyed_stage_violations(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Every line and rule it breaks in the keyed staging load, so that rejected batches can be explained."""
    base = table_dir or new_work_dir(spark, "keyed_stage")
    keyed_stage_load(spark, root, base)
    return spark.read.parquet(versions(spark, base)[-1]["violations"]).withColumnRenamed("column", "column_name").select(
        "batch_id", "line_no", "column_name", "value", "rule"
    )


def keyed_stage_update(spark: SparkSession, root: str, table_dir: str | None = None, name: str = "keyed_stage") -> DataFrame:
    """Apply requested text changes in ``update_id`` order under the width checks.

    Valid updates of stored keys are reduced to the last one per key (a
    partial aggregate); the result is written as a new table version, never
    over the version being read.  Rejected updates are written with column and
    value.
    """
    base = table_dir or new_work_dir(spark, name)
    current = keyed_stage_load(spark, root, base, name)
    updates = read_table(spark, root, "stage_updates").withColumn("new_string", V.fit_width("new_string", KEYED_WIDTH))
    bad = F.col("new_string").isNull() | V.too_wide("new_string", KEYED_WIDTH)
    rejected = updates.filter(bad).select(
        "update_id",
        "test_id",
        F.lit("some_string").alias("column"),
        F.col("new_string").alias("value"),
        F.when(F.col("new_string").isNull(), F.lit("missing_text")).otherwise(F.lit("text_too_long")).alias("rule"),
    )
    last = (
        updates.filter(~bad)
        .groupBy("test_id")
        .agg(F.max(F.struct("update_id", "new_string")).alias("_u"))
    )
    new = current.join(last, "test_id", "left").select(
        "test_id",
        "some_id",
        F.coalesce(F.col("_u.new_string"), F.col("some_string")).alias("some_string"),
        F.col("_u.update_id").alias("last_update_id"),
    )
    part = {"data": write_part(new, base)}
    add_version(spark, base, [part], rejected_updates=write_part(rejected, base, "rejected_updates"))
    return publish(read_parts(spark, [part], UPDATED_SCHEMA), name)


# --------------------------------------------------------------- narrow stage


def narrow_candidates(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = rows.withColumn("some_string", V.fit_width("some_string", NARROW_WIDTH))
    checks = [
        V.violation("some_string", F.col("some_string"), "missing_text", F.col("some_string").isNull()),
        V.violation("some_string", F.col("some_string"), "text_too_long", V.too_wide("some_string", NARROW_WIDTH)),
    ]
    rows = reliable_checkpoint(V.with_checks(rows, checks))
    return rows.drop("_violations"), V.explode_violations(rows)


def narrow_stage_load(spark: SparkSession, root: str, table_dir: str | None = None, name: str = "narrow_stage") -> DataFrame:
    """Load offered batches into the narrow staging table, numbering accepted rows from 1 by 1.

    Ids follow (batch_id, line_no).  A further load into the same folder adds to
    its table: ids continue from the stored maximum, rejected batches use none,
    and batches that are stored already change nothing.
    """
    return load_narrow(offered_batches(spark, root, "narrow"), table_dir or new_work_dir(spark, name), name)


def load_narrow(offered: DataFrame, base: str, name: str) -> DataFrame:
    """Add the accepted ``offered`` rows to the table below ``base``; returns and names the whole table."""
    spark = offered.sparkSession
    earlier = versions(spark, base)
    parts, start = (earlier[-1]["parts"] if earlier else []), 0
    if parts:
        stored = read_parts(spark, parts, NARROW_SCHEMA)
        offered = offered.join(stored.select("batch_id").distinct(), "batch_id", "left_anti")
        start = stored.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    rows, violations = narrow_candidates(offered)
    accepted = rows.join(violations.select("batch_id").distinct(), "batch_id", "left_anti")
    numbered = with_positions(accepted.select("batch_id", "line_no", "some_string"), [F.col("batch_id"), F.col("line_no")], "_pos")
    table = numbered.select(
        (F.col("_pos") + F.lit(start)).cast("bigint").alias("id"),
        "some_string",
        F.col("batch_id").cast("bigint"),
        F.col("line_no").cast("int"),
    )
    parts = [*parts, {"data": write_part(table, base)}]
    add_version(spark, base, parts, violations=write_part(violations.withColumn("width", F.lit(NARROW_WIDTH)), base, "violations"))
    return publish(read_parts(spark, parts, NARROW_SCHEMA), name)


def narrow_stage_second_load(
    spark: SparkSession, root: str, before: str = "2024-01-01", table_dir: str | None = None, name: str = "narrow_stage"
) -> DataFrame:
    """Load the batches that arrived before a day, then offer the whole feed again.

    Shows that ids continue and that nothing is stored twice: ``load_no`` tells
    which of the two loads stored a row.
    """
    base = table_dir or new_work_dir(spark, name)
    arrived = read_table(spark, root, "stage_batches", ["batch_id", "loaded_at"]).groupBy("batch_id").agg(F.min("loaded_at").alias("first"))
    early = arrived.where(F.col("first") < F.lit(before).cast("timestamp_ntz")).select("batch_id")
    offered = offered_batches(spark, root, "narrow")
    last_id = load_narrow(offered.join(early, "batch_id", "left_semi"), base, name).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    return load_narrow(offered, base, name).withColumn("load_no", F.when(F.col("id") <= last_id, 1).otherwise(2))


# ------------------------------------------------------ restartable keyed load


def stage_load_restart(
    spark: SparkSession,
    root: str,
    table_dir: str | None = None,
    chunks: int = 4,
    stop_after: int | None = None,
) -> DataFrame:
    """Run the keyed load incrementally in ascending batch-id chunks, resumable after a stop.

    Each chunk becomes a part of the table and a version of its own, which also
    lists the batches decided so far.  A chunk written partly before a stop
    leaves no rows, and a restart takes up every batch that is not listed.

    A late batch with a lower id may take keys that later batches already
    stored, and so free others.  All decisions from its place on are therefore
    taken again, and one version replaces the parts that held them: the table
    always equals a full load of the batches decided so far.  ``stop_after``
    ends the run after that many chunks (to stop early on purpose).
    """
    base = table_dir or new_work_dir(spark, "keyed_stage_incremental")
    offered = offered_batches(spark, root, "keyed")
    parts, cuts = current_parts(spark, base), []
    waiting = offered.select("batch_id").distinct()
    if parts:
        waiting = waiting.join(spark.read.parquet(*[part["batches"] for part in parts]), "batch_id", "left_anti")
        first = waiting.agg(F.min("batch_id")).first()[0]
        if first is None:
            return read_parts(spark, parts, KEYED_SCHEMA)
        decided = parts[-1]["last"]
        parts = [part for part in parts if part["last"] < first]
        if first < decided:
            cuts, waiting = [decided], waiting.where(F.col("batch_id") > decided)
        if parts:
            offered = offered.where(F.col("batch_id") > parts[-1]["last"])
    if chunks > 1:
        cuts += waiting.agg(F.percentile_approx("batch_id", [i / chunks for i in range(1, chunks)])).first()[0] or []
    rows, violations = keyed_candidates(offered)
    low = None
    for ran, high in enumerate([*sorted(set(cuts)), None]):
        if ran == stop_after:
            break
        chosen = F.lit(True) if low is None else F.col("batch_id") > low
        if high is not None:
            chosen &= F.col("batch_id") <= high
        low = high
        chunk = rows.where(chosen)
        last = chunk.agg(F.max("batch_id")).first()[0]
        if last is None:
            continue
        stored_keys = read_parts(spark, parts, KEYED_SCHEMA).select("test_id") if parts else None
        table, _ = accept_keyed(chunk, violations.where(chosen), stored_keys)
        part = {"data": write_part(table, base), "batches": write_part(chunk.select("batch_id").distinct(), base, "batches"), "last": last}
        parts = [*parts, part]
        add_version(spark, base, parts)
    return read_parts(spark, parts, KEYED_SCHEMA)


def current_parts(spark: SparkSession, base: str) -> list[dict]:
    """Parts of the latest version, in the order of their batches."""
    found = versions(spark, base)
    return found[-1]["parts"] if found else []


# --------------------------------------------------------------- order writes


def write_sorted_copy(df: DataFrame, keys: list[str], columns: list[str], path: str, partitions: int | None = None) -> DataFrame:
    """Write chosen columns range-partitioned and sorted by ``keys``, so each file
    covers a contiguous key range and readers skip files by min/max statistics."""
    n = partitions or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cols = [F.col(k) for k in keys]
    df.select(*columns).repartitionByRange(n, *cols).sortWithinPartitions(*cols).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def sorted_order_copy(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Key-sorted copy of unshipped orders (custid, orderid, orderdate, requireddate)."""
    path = out_dir or new_work_dir(spark, "unshipped_orders_by_customer")
    o = orders(spark, root, "custid", "orderdate", "requireddate", where=F.col("shippeddate").isNull())
    return write_sorted_copy(o, ["custid", "orderid"], ["custid", "orderid", "orderdate", "requireddate"], path)


SORTED_ORDER_COPY_SQL = "SELECT DISTINCT custid, orderid, orderdate, requireddate FROM sales_orders WHERE shippeddate IS NULL"


def order_dedup(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the order table with one row per order, every column and type unchanged."""
    path = out_dir or new_work_dir(spark, "orders_dedup")
    orders(spark, root).write.parquet(path)
    return spark.read.parquet(path)


ORDER_DEDUP_SQL = "SELECT DISTINCT * FROM sales_orders"


def broken_rules() -> Column:
    """Rules that an order breaks: missing freight, city or country, shipped before ordered."""
    checks = F.array(
        F.when(F.col("freight").isNull(), F.struct(F.lit("missing_freight").alias("rule"), F.lit(None).cast("string").alias("value"))),
        F.when(F.col("shipcity").isNull(), F.struct(F.lit("missing_city").alias("rule"), F.lit(None).cast("string").alias("value"))),
        F.when(F.col("shipcountry").isNull(), F.struct(F.lit("missing_country").alias("rule"), F.lit(None).cast("string").alias("value"))),
        F.when(
            F.col("shippeddate") < F.col("orderdate"),
            F.struct(F.lit("shipped_before_ordered").alias("rule"), F.date_format("shippeddate", "yyyy-MM-dd").alias("value")),
        ),
    )
    return F.filter(checks, lambda x: x.isNotNull())


def orders_quarantine(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate orders; write clean orders and quarantined orders with their rules; return violations.

    The feed is read and deduplicated once, with the broken rules attached.
    """
    base = out_dir or new_work_dir(spark, "orders_quarantine")
    orders(spark, root).withColumn("broken", broken_rules()).write.parquet(f"{base}/checked")
    checked = spark.read.parquet(f"{base}/checked")
    checked.where(F.size("broken") == 0).drop("broken").write.parquet(f"{base}/clean")
    bad = checked.where(F.size("broken") > 0)
    bad.withColumn("rules", F.array_sort("broken.rule")).drop("broken").write.parquet(f"{base}/quarantined")
    bad.select("orderid", F.inline("broken")).write.parquet(f"{base}/violations")
    return spark.read.parquet(f"{base}/violations")


ORDERS_QUARANTINE_SQL = """
WITH o AS (SELECT DISTINCT * FROM sales_orders)
SELECT orderid, 'missing_freight' AS rule, CAST(NULL AS VARCHAR) AS value FROM o WHERE freight IS NULL
UNION ALL SELECT orderid, 'missing_city', NULL FROM o WHERE shipcity IS NULL
UNION ALL SELECT orderid, 'missing_country', NULL FROM o WHERE shipcountry IS NULL
UNION ALL SELECT orderid, 'shipped_before_ordered', strftime(shippeddate, '%Y-%m-%d') FROM o WHERE shippeddate < orderdate"""


# ----------------------------------------------------------------- saved query


def saved_query(spark: SparkSession, root: str, emp: str = "6") -> DataFrame:
    """Define a named table query, redefine it with a text parameter, call it by argument name."""
    orders(spark, root, "orderdate", "shippeddate", "custid", "empid").createOrReplaceTempView("orders_feed")
    spark.sql(
        """CREATE OR REPLACE TEMPORARY FUNCTION orders_for_employee(emp INT)
           RETURNS TABLE (orderid BIGINT, orderdate DATE, shippeddate DATE, custid BIGINT)
           RETURN SELECT orderid, orderdate, shippeddate, custid FROM orders_feed WHERE empid = emp"""
    )
    spark.sql(
        """CREATE OR REPLACE TEMPORARY FUNCTION orders_for_employee(emp STRING)
           RETURNS TABLE (orderid BIGINT, orderdate DATE, shippeddate DATE, custid BIGINT)
           RETURN SELECT orderid, orderdate, shippeddate, custid FROM orders_feed WHERE empid = CAST(emp AS INT)"""
    )
    return spark.sql("SELECT * FROM orders_for_employee(emp => :emp)", args={"emp": emp})


SAVED_QUERY_SQL = "SELECT DISTINCT orderid, orderdate, shippeddate, custid FROM sales_orders WHERE empid = 6"


def table_drop_if_exists(spark: SparkSession, root: str, name: str = "orders_stage") -> DataFrame:
    """Re-runnable staging of the distinct orders: drop the staged view, table and saved
    query if present (missing ones are no error), then stage the orders again."""
    drop_if_exists(spark, name, "view")
    drop_if_exists(spark, name, "table")
    drop_if_exists(spark, f"{name}_query", "function")
    staged = orders(spark, root)
    staged.createOrReplaceTempView(name)
    return spark.table(name)
