"""Loaders shared by the jobs: each feed read once per job, deduplicated by its key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from framekit.sources.tables import distinct_by, read_table


def orders(spark: SparkSession, root: str, *columns: str, where: Column | None = None) -> DataFrame:
    """Order headers, one row per ``orderid`` (the feed resends exact copies).

    ``where`` filters rows before the deduplication: copies are identical, so
    a row predicate holds for all copies of an order or for none, and applied
    first it reaches the Parquet scan.
    """
    cols = ["orderid", *[c for c in columns if c != "orderid"]] if columns else None
    raw = read_table(spark, root, "sales_orders", cols)
    if where is not None:
        raw = raw.filter(where)
    return distinct_by(raw, ["orderid"])


def order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with exact repeated rows merged, hash-partitioned by ``orderid``.

    Partitioning by ``orderid`` before the merge lets the merge, per-order
    windows and aggregates, and joins on ``orderid`` share one shuffle.  An
    order has a bounded number of lines, so no partition key is hot.
    """
    return read_table(spark, root, "order_details").repartition("orderid").distinct()


def samples(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Water samples, one row per ``sample_id`` (the lab resends exact copies)."""
    cols = ["sample_id", *[c for c in columns if c != "sample_id"]] if columns else None
    return distinct_by(read_table(spark, root, "water_samples", cols), ["sample_id"])


def notes(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Order notes; ``note_id`` is unique."""
    cols = ["note_id", *[c for c in columns if c != "note_id"]] if columns else None
    return read_table(spark, root, "order_notes", cols)


def states(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "states")


TEST_COLUMNS = ["browning_test", "richter_test", "kelvin_test", "harris_test", "patel_test"]
