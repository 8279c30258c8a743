"""Exact and estimated distinct counts over the large single-column table (``large_values``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framekit.sources.tables import read_table


def value_distinct_count(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct non-NULL values and the row count.

    Spark plans the distinct count as a partial aggregate on the value (one
    shuffle of distinct values per task), not a single-task set.
    """
    v = read_table(spark, root, "large_values", ["some_int"])
    return v.agg(F.count_distinct("some_int").alias("unique_values"), F.count(F.lit(1)).alias("row_count"))


VALUE_DISTINCT_COUNT_SQL = "SELECT count(DISTINCT some_int) AS unique_values, count(*) AS row_count FROM large_values"


def value_approx_distinct_count(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct non-NULL values from a HyperLogLog++ sketch.

    Sketches are merged, so the estimate does not depend on row order or the split.
    """
    v = read_table(spark, root, "large_values", ["some_int"])
    return v.agg(F.approx_count_distinct("some_int", rsd).alias("approx_unique_values"))
