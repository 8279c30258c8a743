"""Jobs over the water lab's readings (``water_samples``).

The lab resends readings as exact copies; jobs reduce the feed to one row per
``sample_id`` unless copies cannot change the answer (extremes).  Times are
``timestamp_ntz`` and every bucket is computed without the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framekit.functions import dates as D
from framekit.operators import aggregates as A
from framekit.operators import gaps as G
from framekit.operators import sequence as S
from framekit.plans.common import TEST_COLUMNS, samples
from framekit.sources.tables import new_work_dir, read_table

_S = "WITH s AS (SELECT DISTINCT * FROM water_samples) "


def highest_result() -> F.Column:
    """Greatest non-NULL of the five tests, NULL when all are NULL."""
    return F.greatest(*[F.col(c) for c in TEST_COLUMNS])


def lowest_result() -> F.Column:
    return F.least(*[F.col(c) for c in TEST_COLUMNS])


def sample_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Highest and lowest of the five test results of every sample."""
    s = samples(spark, root, "basin_id", "sample_time", *TEST_COLUMNS)
    return s.select(
        "sample_id", "basin_id", "sample_time", highest_result().alias("highest_result"), lowest_result().alias("lowest_result")
    )


SAMPLE_EXTREMES_SQL = _S + """
SELECT sample_id, basin_id, sample_time,
       greatest(browning_test, richter_test, kelvin_test, harris_test, patel_test) AS highest_result,
       least(browning_test, richter_test, kelvin_test, harris_test, patel_test) AS lowest_result FROM s"""


def basin_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Highest and lowest result ever recorded per basin; copies cannot change extremes, so no dedup."""
    s = read_table(spark, root, "water_samples", ["basin_id", *TEST_COLUMNS])
    return s.groupBy("basin_id").agg(
        F.max(highest_result()).alias("highest_ever"), F.min(lowest_result()).alias("lowest_ever")
    )


BASIN_EXTREMES_SQL = """
SELECT basin_id, max(greatest(browning_test, richter_test, kelvin_test, harris_test, patel_test)) AS highest_ever,
       min(least(browning_test, richter_test, kelvin_test, harris_test, patel_test)) AS lowest_ever
FROM water_samples GROUP BY basin_id"""


def basin_test_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of each basin's per-sample highest result."""
    s = samples(spark, root, "basin_id", *TEST_COLUMNS).select("basin_id", highest_result().alias("h"))
    s = s.filter(F.col("h").isNotNull())
    g = s.groupBy("basin_id").agg(F.count(F.lit(1)).alias("n_samples"), A.percentile_disc("h", [0.5, 0.95]).alias("_p"))
    return g.select("basin_id", "n_samples", F.col("_p")[0].alias("median_high"), F.col("_p")[1].alias("p95_high"))


def samples_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Distinct samples per clock hour of sample time, across all basins."""
    s = samples(spark, root, "sample_time")
    return s.groupBy(D.floor_ntz("sample_time", "hour").alias("sample_hour")).agg(F.count(F.lit(1)).alias("sample_count"))


SAMPLES_PER_HOUR_SQL = _S + "SELECT date_trunc('hour', sample_time) AS sample_hour, count(*) AS sample_count FROM s GROUP BY 1"


def sample_time_truncations(spark: SparkSession, root: str) -> DataFrame:
    """Each sample's time floored to the hour, minute, millisecond and month, zone-free."""
    s = samples(spark, root, "basin_id", "sample_time")
    t = F.col("sample_time")
    return s.select(
        "sample_id",
        "basin_id",
        "sample_time",
        D.floor_ntz(t, "hour").alias("to_hour"),
        D.floor_ntz(t, "minute").alias("to_minute"),
        D.floor_ntz(t, "millisecond").alias("to_millisecond"),
        D.floor_month_ntz(t).alias("to_month"),
    )


SAMPLE_TIME_TRUNCATIONS_SQL = _S + """
SELECT sample_id, basin_id, sample_time, date_trunc('hour', sample_time) AS to_hour,
       date_trunc('minute', sample_time) AS to_minute, date_trunc('millisecond', sample_time) AS to_millisecond,
       date_trunc('month', sample_time) AS to_month FROM s"""


def sample_prior_reading(spark: SparkSession, root: str, max_rows_per_task: int = S.DEFAULT_MAX_ROWS_PER_TASK) -> DataFrame:
    """As-of lookup of each sample's latest strictly earlier sample of the same basin.

    Samples at one time never match each other, so only the last sample of
    each time (largest id) can be matched: a lead over (time, id) marks it,
    and the nearest earlier marked sample is carried forward to every later
    sample.  Both passes share one partitioning of the basin's samples, and
    busy basins are split into buckets by the neighbour operator; no join back
    is needed.
    """
    s = samples(spark, root, "basin_id", "sample_time", "browning_test")
    raw_counts = read_table(spark, root, "water_samples", ["basin_id"]).groupBy("basin_id").count()
    order = ["sample_time", "sample_id"]
    step = S.neighbours(s, ["basin_id"], order, [S.lead("sample_time", 1, "_next_time")], max_rows_per_task, raw_counts)
    last_of_time = F.col("_next_time").isNull() | (F.col("_next_time") != F.col("sample_time"))
    step = step.withColumn("_last", F.when(last_of_time, F.struct("sample_id", "sample_time", "browning_test")))
    res = S.neighbours(step, ["basin_id"], order, [S.prev_nonnull("_last", "_prior")], max_rows_per_task, raw_counts)
    return res.select(
        "sample_id",
        "basin_id",
        "sample_time",
        F.col("_prior.sample_id").alias("prior_sample_id"),
        F.col("_prior.sample_time").alias("prior_sample_time"),
        F.col("_prior.browning_test").alias("prior_browning"),
        (F.timestamp_diff("MICROSECOND", F.col("_prior.sample_time"), F.col("sample_time")) / 1e6).alias(
            "seconds_since_prior"
        ),
    )


SAMPLE_PRIOR_READING_SQL = _S + """,
t AS (SELECT basin_id, sample_time, arg_max(sample_id, sample_id) AS last_id, arg_max(browning_test, sample_id) AS last_b
      FROM s GROUP BY 1, 2),
p AS (SELECT basin_id, sample_time, lag(last_id) OVER w AS pid, lag(sample_time) OVER w AS pt, lag(last_b) OVER w AS pb
      FROM t WINDOW w AS (PARTITION BY basin_id ORDER BY sample_time))
SELECT s.sample_id, s.basin_id, s.sample_time, p.pid AS prior_sample_id, p.pt AS prior_sample_time,
       p.pb AS prior_browning, epoch_us(s.sample_time - p.pt) / 1e6 AS seconds_since_prior
FROM s JOIN p USING (basin_id, sample_time)"""


def basin_hourly_gap_fill(spark: SparkSession, root: str, max_rows_per_task: int = S.DEFAULT_MAX_ROWS_PER_TASK) -> DataFrame:
    """Per basin, every hour from its first to its last sample with counts, mean Browning
    result and the last observed mean carried forward over empty hours.

    Readings are aggregated per basin and observed hour (a partial aggregate),
    then :func:`framekit.operators.gaps.fill_gaps` completes the hours.  The
    output has one row per basin and hour of the data's span, so it grows
    with the span, not with the number of readings.
    """
    s = samples(spark, root, "basin_id", "sample_time", "browning_test").withColumn(
        "hour_start", D.floor_ntz("sample_time", "hour")
    )
    per_hour = s.groupBy("basin_id", "hour_start").agg(
        F.count(F.lit(1)).alias("sample_count"), F.avg("browning_test").alias("mean_browning")
    )
    raw_counts = read_table(spark, root, "water_samples", ["basin_id"]).groupBy("basin_id").count()
    full = G.fill_gaps(
        per_hour, ["basin_id"], "hour_start", "hour", ["mean_browning"], {"sample_count": 0}, raw_counts, max_rows_per_task
    )
    return full.select(
        "basin_id",
        "hour_start",
        "sample_count",
        "mean_browning",
        F.col("mean_browning_filled").alias("filled_browning"),
    )


BASIN_HOURLY_GAP_FILL_SQL = _S + """,
h AS (SELECT basin_id, date_trunc('hour', sample_time) AS hour_start, count(*) AS n, avg(browning_test) AS m FROM s GROUP BY 1, 2),
sp AS (SELECT basin_id, min(hour_start) AS lo, max(hour_start) AS hi FROM h GROUP BY 1),
g AS (SELECT basin_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_start FROM sp)
SELECT g.basin_id, g.hour_start, coalesce(h.n, 0) AS sample_count, h.m AS mean_browning,
       last(h.m IGNORE NULLS) OVER (PARTITION BY g.basin_id ORDER BY g.hour_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled_browning
FROM g LEFT JOIN h ON g.basin_id = h.basin_id AND g.hour_start = h.hour_start"""


def dedup_samples(df: DataFrame) -> DataFrame:
    """One row per ``sample_id`` from a feed that resends readings as exact copies."""
    return df.dropDuplicates(["sample_id"])


def sample_dedup(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the deduplicated sample table and return it read back."""
    path = out_dir or new_work_dir(spark, "sample_dedup")
    dedup_samples(read_table(spark, root, "water_samples")).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


SAMPLE_DEDUP_SQL = "SELECT DISTINCT * FROM water_samples"


def samples_per_90_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct samples per basin in fixed 90-minute buckets counted from 1900-01-01 00:00."""
    s = samples(spark, root, "basin_id", "sample_time")
    return s.groupBy("basin_id", D.floor_ntz("sample_time", "minute", 90).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("sample_count")
    )


SAMPLES_PER_90_MINUTES_SQL = _S + """
SELECT basin_id, time_bucket(INTERVAL 90 MINUTE, sample_time, TIMESTAMP '1900-01-01 00:00:00') AS bucket_start,
       count(*) AS sample_count FROM s GROUP BY 1, 2"""


def basin_monthly_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Per basin and month of sample time: distinct samples and the highest and lowest result."""
    s = samples(spark, root, "basin_id", "sample_time", *TEST_COLUMNS)
    return s.groupBy("basin_id", D.month_start("sample_time").alias("month_start")).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.max(highest_result()).alias("highest_result"),
        F.min(lowest_result()).alias("lowest_result"),
    )


BASIN_MONTHLY_EXTREMES_SQL = _S + """
SELECT basin_id, CAST(date_trunc('month', sample_time) AS DATE) AS month_start, count(*) AS n_samples,
       max(greatest(browning_test, richter_test, kelvin_test, harris_test, patel_test)) AS highest_result,
       min(least(browning_test, richter_test, kelvin_test, harris_test, patel_test)) AS lowest_result
FROM s GROUP BY 1, 2"""


# Result values the lab writes when a test could not be read.
SENTINEL_RESULTS = [99.99, -1.0]


def samples_sentinel_share(spark: SparkSession, root: str) -> DataFrame:
    """Per basin and month of sample time: distinct samples, those with any sentinel result, and their share."""
    s = samples(spark, root, "basin_id", "sample_time", *TEST_COLUMNS)
    flagged = F.greatest(*[F.col(c).isin(SENTINEL_RESULTS) for c in TEST_COLUMNS])
    g = s.groupBy("basin_id", D.month_start("sample_time").alias("month_start")).agg(
        F.count(F.lit(1)).alias("n_samples"), F.count_if(F.coalesce(flagged, F.lit(False))).alias("n_sentinel")
    )
    return g.withColumn("sentinel_share", F.col("n_sentinel") / F.col("n_samples"))


SAMPLES_SENTINEL_SHARE_SQL = _S + """
SELECT basin_id, CAST(date_trunc('month', sample_time) AS DATE) AS month_start, count(*) AS n_samples,
       count(*) FILTER (WHERE browning_test IN (99.99, -1.0) OR richter_test IN (99.99, -1.0) OR kelvin_test IN (99.99, -1.0)
                        OR harris_test IN (99.99, -1.0) OR patel_test IN (99.99, -1.0)) AS n_sentinel,
       n_sentinel / count(*) AS sentinel_share
FROM s GROUP BY 1, 2"""
