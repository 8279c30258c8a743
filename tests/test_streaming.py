"""Streaming jobs replayed to the end against batch SQL, and restarted midway."""

import os
import shutil
import tempfile
from pathlib import Path

import pyarrow.parquet as pq

from framekit.plans import samples as SA
from framekit.streaming import feeds as FS
from tests.compare import assert_same


def test_hourly_counts_match_sql(spark, data_dir):
    root = f"{data_dir.rstrip('/')}/odd"
    assert_same(FS.hourly_sample_counts(spark, root, tempfile.mkdtemp()), root, FS.HOURLY_SAMPLE_STREAM_SQL)


def test_extremes_match_batch(spark, data_dir):
    root = f"{data_dir.rstrip('/')}/odd"
    assert_same(FS.basin_extremes_streamed(spark, root, tempfile.mkdtemp()), root, SA.BASIN_EXTREMES_SQL)


def test_order_dedup_matches_sql(spark, data_dir):
    root = f"{data_dir.rstrip('/')}/odd"
    assert_same(FS.orders_deduplicated_stream(spark, root, tempfile.mkdtemp()), root, FS.ORDER_STREAM_DEDUP_SQL)


def test_order_dedup_survives_restart_with_resent_file(spark, data_dir):
    """Two arrivals of files; the second resends orders already passed on."""
    src = f"{data_dir.rstrip('/')}/sf0.001/sales_orders.parquet"
    feed = tempfile.mkdtemp()
    work = tempfile.mkdtemp()
    rows = pq.read_table(src)
    half = rows.num_rows // 2
    pq.write_table(rows.slice(0, half + 20), f"{feed}/part-0.parquet")
    first = FS.run_order_stream_dedup(spark, feed, work).count()
    pq.write_table(rows.slice(half, rows.num_rows - half), f"{feed}/part-1.parquet")
    final = FS.run_order_stream_dedup(spark, feed, work)
    ids = [r["orderid"] for r in final.select("orderid").collect()]
    assert len(ids) == len(set(ids)) == len(set(rows.column("orderid").to_pylist()))
    assert first < len(ids)
    shutil.rmtree(feed)


def test_hourly_counts_close_open_hours_from_a_second_file(spark, data_dir):
    """Readings split over two arrivals; the second run must neither lose nor double hours."""
    root = f"{data_dir.rstrip('/')}/sf0.001"
    rows = pq.read_table(f"{root}/water_samples.parquet")
    feed, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    order = rows.sort_by("received_time")
    half = order.num_rows // 2
    pq.write_table(order.slice(0, half), f"{feed}/part-0.parquet")
    FS.run_hourly_sample_stream(spark, feed, work)
    pq.write_table(order.slice(half, order.num_rows - half), f"{feed}/part-1.parquet")
    got = FS.run_hourly_sample_stream(spark, feed, work)
    ref = tempfile.mkdtemp()
    pq.write_table(rows, f"{ref}/water_samples.parquet")
    assert_same(got, ref, FS.HOURLY_SAMPLE_STREAM_SQL)


def test_order_dedup_over_several_micro_batches(spark, data_dir):
    """One file per micro-batch, with orders resent from batch to batch."""
    rows = pq.read_table(f"{data_dir.rstrip('/')}/sf0.001/sales_orders.parquet")
    feed, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    for i in range(4):
        pq.write_table(rows.slice(i * rows.num_rows // 5, 2 * rows.num_rows // 5 + 1), f"{feed}/part-{i}.parquet")
    got = FS.run_order_stream_dedup(spark, feed, work, max_files_per_trigger=1)
    assert sorted(r["orderid"] for r in got.select("orderid").collect()) == sorted(set(rows.column("orderid").to_pylist()))
    assert len(list(Path(work, "checkpoint", "commits").glob("[0-9]*"))) == 4


def test_hourly_counts_from_files_out_of_order(spark, data_dir):
    """One file per micro-batch; later readings come first, and hours are spread over files."""
    root = f"{data_dir.rstrip('/')}/sf0.001"
    rows = pq.read_table(f"{root}/water_samples.parquet").sort_by("received_time")
    feed, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    parts = [rows.take(list(range(i, rows.num_rows // 2, 2))) for i in (0, 1)] + [rows.slice(rows.num_rows // 2)]
    for place, i in enumerate((0, 2, 1)):
        pq.write_table(parts[i], f"{feed}/part-{i}.parquet")
        os.utime(f"{feed}/part-{i}.parquet", (1_700_000_000 + place * 60,) * 2)
    assert_same(FS.run_hourly_sample_stream(spark, feed, work, max_files_per_trigger=1), root, FS.HOURLY_SAMPLE_STREAM_SQL)
