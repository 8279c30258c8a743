"""Whole-table order: sorted output with gap-free positions, and top-n per key.

``with_positions`` numbers rows 1..N in a total order without sending the
table to one task.  Rows are range-partitioned on the sort keys (Spark samples
the boundaries), sorted within each partition, and numbered locally with the
partition-local part of ``monotonically_increasing_id``.  Per-partition row
counts (one row per partition, so the table broadcast back is bounded by the
partition count) give each partition's offset.  Both branches read the same
range split, materialised once with a reliable checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framekit.sources.tables import reliable_checkpoint


def with_positions(df: DataFrame, order: list[Column], out: str = "position", partitions: int | None = None) -> DataFrame:
    """Add a 1-based gap-free position in ``order`` (which must be a total order)."""
    n = partitions or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ranged = ranged.withColumns(
        {"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}
    ).withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    # Partition ids and local indexes must come from one evaluation of the range
    # split; a reliable checkpoint (in the session's shared checkpoint folder)
    # fixes them before the counts are taken.
    ranged = reliable_checkpoint(ranged)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_pid", "_offset")
    out_df = ranged.join(F.broadcast(offsets), "_pid").withColumn(out, F.col("_offset") + F.col("_local") + 1)
    return out_df.drop("_pid", "_mid", "_local", "_offset")


def top_n_per_key(df: DataFrame, keys: list[str], order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first n rows of every key in ``order``, numbered 1..n.

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so each task sends at most n rows per key even for a huge key.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)
