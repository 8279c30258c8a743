"""Structured Streaming jobs over the order and lab feeds.

Each job reads a feed folder (or file) as a stream of Parquet files in
arrival order, keeps its state in a checkpoint folder so a restart neither
loses nor repeats work, and writes to a Parquet sink.  ``run_*`` helpers
replay a bounded table to the end (``availableNow``) and return the sink read
back; the ``*_stream`` builders return the unstarted streaming DataFrame for
use with any trigger.

Watermarks need a ``TIMESTAMP`` column; zone-free times are carried as the
same wall-clock read in UTC (microseconds since the epoch), so no session zone
or daylight-saving rule moves them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framekit.functions import dates as D
from framekit.plans.common import TEST_COLUMNS
from framekit.sources.tables import new_work_dir, table_path

# A reading is late, and never counted, when it arrives at or after its hour's end plus this.
LATE_AFTER_HOUR_END_HOURS = 2


def wall_clock_instant(ts) -> F.Column:
    """A ``timestamp_ntz`` as a ``TIMESTAMP`` holding the same wall-clock in UTC."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c))


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1000) -> DataFrame:
    """A Parquet feed as a stream, with the schema taken from the files present.

    A backlog is read in micro-batches of at most ``max_files_per_trigger`` files.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet"):
        # A feed given as one file or folder name: watch it through a glob, so
        # the stream source treats its parent as the base folder.
        path = path + "*"
    return reader.parquet(path)


# ------------------------------------------------------------ hourly counts


def counted_readings(samples: DataFrame) -> DataFrame:
    """Readings that count: not late for their hour, with the hour and its closing instant."""
    hour = D.floor_ntz("sample_time", "hour")
    close = F.timestamp_add("HOUR", F.lit(1 + LATE_AFTER_HOUR_END_HOURS), hour)
    return (
        samples.select("sample_id", "basin_id", "sample_time", "received_time")
        .withColumn("hour_start", hour)
        .filter(F.col("received_time") < close)
        .withColumn("_closes_at", wall_clock_instant(close))
    )


def hourly_sample_stream(samples: DataFrame) -> DataFrame:
    """Per basin and sample hour, the count of distinct counted readings, emitted once closed.

    An hour closes when readings arriving later can no longer count for it;
    the watermark on the closing instant, delayed by the lateness allowance,
    tells Spark when to emit the hour and drop its state.  Copies of a reading
    share its closing instant, so duplicate state is dropped with the hour.
    """
    delay = f"{1 + LATE_AFTER_HOUR_END_HOURS} hours"
    r = counted_readings(samples).withWatermark("_closes_at", delay)
    r = r.dropDuplicates(["sample_id", "_closes_at"])
    return r.groupBy("basin_id", "hour_start", "_closes_at").agg(F.count(F.lit(1)).alias("sample_count"))


def run_hourly_sample_stream(spark: SparkSession, feed: str, work_dir: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Replay ``feed`` to its end through :func:`hourly_sample_stream`.

    Files need not come in the order of their readings, so the stream may have
    closed an hour before all of its readings were read, and the newest hours
    are still open when the feed ends.  One final batch therefore counts the
    feed again.  A count only grows with more readings, so the higher one
    holds; hours of files that have left the feed stay as the stream counted
    them.  The batch is written apart from the stream's committed output, so
    running again after more files arrive resumes the stream from its
    checkpoint: nothing is lost or counted twice.
    """
    q = (
        hourly_sample_stream(read_feed(spark, feed, max_files_per_trigger))
        .writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .option("path", f"{work_dir}/closed")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    closed = spark.read.schema("basin_id int, hour_start timestamp_ntz, _closes_at timestamp, sample_count bigint").parquet(
        f"{work_dir}/closed"
    )
    readings = counted_readings(spark.read.parquet(feed)).dropDuplicates(["sample_id", "_closes_at"])
    counts = readings.groupBy("basin_id", "hour_start").agg(F.count(F.lit(1)).alias("sample_count"))
    end_path = f"{work_dir}/counted_at_end/{uuid.uuid4().hex}"
    counts.write.mode("errorifexists").parquet(end_path)
    both = closed.select("basin_id", "hour_start", "sample_count").unionByName(spark.read.parquet(end_path))
    return both.groupBy("basin_id", "hour_start").agg(F.max("sample_count").alias("sample_count"))


def hourly_sample_counts(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Hourly sample counts per basin from the lab feed read as a stream."""
    return run_hourly_sample_stream(spark, table_path(root, "water_samples"), work_dir or new_work_dir(spark, "hourly_samples"))


HOURLY_SAMPLE_STREAM_SQL = """
WITH r AS (SELECT DISTINCT sample_id, basin_id, date_trunc('hour', sample_time) AS hour_start FROM water_samples
           WHERE received_time < date_trunc('hour', sample_time) + INTERVAL 3 HOUR)
SELECT basin_id, hour_start, count(*) AS sample_count FROM r GROUP BY 1, 2"""


# ---------------------------------------------------------- running extremes


def basin_extremes_stream(samples: DataFrame) -> DataFrame:
    """Running highest and lowest test result per basin; a basin's row is emitted when it changes."""
    return samples.groupBy("basin_id").agg(
        F.max(F.greatest(*[F.col(c) for c in TEST_COLUMNS])).alias("highest_ever"),
        F.min(F.least(*[F.col(c) for c in TEST_COLUMNS])).alias("lowest_ever"),
    )


def run_basin_extremes_stream(spark: SparkSession, feed: str, work_dir: str) -> DataFrame:
    """Replay ``feed`` through :func:`basin_extremes_stream` in update mode.

    Every micro-batch appends its changed rows; extremes only grow outward,
    so the current table is the max/min per basin over all appended rows, and
    a micro-batch repeated after a restart changes nothing.
    """
    out = f"{work_dir}/changes"

    def append_changes(batch: DataFrame, epoch_id: int) -> None:
        batch.withColumn("epoch", F.lit(epoch_id)).write.mode("append").parquet(out)

    q = (
        basin_extremes_stream(read_feed(spark, feed))
        .writeStream.outputMode("update")
        .foreachBatch(append_changes)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    changes = spark.read.parquet(out)
    return changes.groupBy("basin_id").agg(F.max("highest_ever").alias("highest_ever"), F.min("lowest_ever").alias("lowest_ever"))


def basin_extremes_streamed(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Per-basin extremes from the lab feed read as a stream."""
    return run_basin_extremes_stream(spark, table_path(root, "water_samples"), work_dir or new_work_dir(spark, "basin_extremes"))


# ----------------------------------------------------------------- order dedup

ORDER_STREAM_COLUMNS = ["orderid", "custid", "empid", "orderdate", "shippeddate", "freight", "entered_at"]


def order_stream_dedup(orders: DataFrame) -> DataFrame:
    """Each order once, on its first arrival; the seen ids live in the state store.

    Resends can come at any time, so seen ids are kept for good.  Start the
    stream with :func:`state_on_disk`, so that they need not fit in memory.
    """
    return orders.select(*ORDER_STREAM_COLUMNS).dropDuplicates(["orderid"])


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, on disk instead of in executor memory."""
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def run_order_stream_dedup(spark: SparkSession, feed: str, work_dir: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Replay ``feed`` to its end through :func:`order_stream_dedup`; a further run goes on where this one ended."""
    with state_on_disk(spark):
        q = (
            order_stream_dedup(read_feed(spark, feed, max_files_per_trigger))
            .writeStream.outputMode("append")
            .format("parquet")
            .option("checkpointLocation", f"{work_dir}/checkpoint")
            .option("path", f"{work_dir}/orders")
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
    return spark.read.parquet(f"{work_dir}/orders")


def orders_deduplicated_stream(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """The order feed read as a stream with every resent copy dropped."""
    return run_order_stream_dedup(spark, table_path(root, "sales_orders"), work_dir or new_work_dir(spark, "order_stream"))


ORDER_STREAM_DEDUP_SQL = "SELECT DISTINCT orderid, custid, empid, orderdate, shippeddate, freight, entered_at FROM sales_orders"
