"""Number series as distributed tables, and one-row-per-token splitting.

Series come from ``spark.range``, which Spark generates in parallel slices
without materialising an array; ``sequence`` would build one array in one
row and fails on a step in the wrong direction.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def series_int(spark: SparkSession, start: int, stop: int, step: int | None = None) -> DataFrame:
    """Inclusive integer series in column ``value``.

    The default step is 1, or -1 when ``start > stop``; a step pointing away
    from ``stop`` gives no rows; a zero step is an error.
    """
    if step is None:
        step = -1 if start > stop else 1
    if step == 0:
        raise ValueError("series step must not be zero")
    if (step > 0 and start > stop) or (step < 0 and start < stop):
        return spark.range(0).select(F.col("id").alias("value"))
    end = stop + (1 if step > 0 else -1)
    return spark.range(start, end, step).select(F.col("id").alias("value"))


def series_decimal(spark: SparkSession, start, stop, step, scale: int | None = None) -> DataFrame:
    """Decimal series from ``start`` by ``step`` that never passes ``stop``, in column ``value``."""
    a, b, s = Decimal(str(start)), Decimal(str(stop)), Decimal(str(step))
    if s == 0:
        raise ValueError("series step must not be zero")
    n = max(0, int((b - a) // s) + 1) if (s > 0 and a <= b) or (s < 0 and a >= b) else 0
    if scale is None:
        scale = max(-a.as_tuple().exponent, -s.as_tuple().exponent, 0)
    dtype = f"decimal(38,{scale})"
    return spark.range(n).select(
        (F.lit(a).cast(dtype) + F.col("id").cast(dtype) * F.lit(s).cast(dtype)).cast(dtype).alias("value")
    )


def split_rows(df: DataFrame, col: str, sep: str, out: str = "value") -> DataFrame:
    """One row per ``sep``-separated token of ``col``; empty tokens stay, NULL gives no rows."""
    pattern = "\\Q" + sep + "\\E"
    return df.withColumn(out, F.explode(F.split(F.col(col), pattern, -1)))


def split_rows_ordinal(df: DataFrame, col: str, sep: str, out: str = "value", ordinal: str = "ordinal") -> DataFrame:
    """Like :func:`split_rows`, with each token's 1-based position."""
    pattern = "\\Q" + sep + "\\E"
    df = df.select("*", F.posexplode(F.split(F.col(col), pattern, -1)).alias("_pos", out))
    return df.withColumn(ordinal, (F.col("_pos") + 1).cast("long")).drop("_pos")


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Add absent columns with their default values; present columns, NULLs included, stay."""
    missing = {k: (v if isinstance(v, Column) else F.lit(v)) for k, v in defaults.items() if k not in df.columns}
    return df.withColumns(missing) if missing else df
