"""Working with exports of a table that other systems deliver: loading several layouts, comparing two states."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from framekit.functions.predicates import equal_or_both_null
from framekit.sources.series import fill_defaults
from framekit.sources.tables import distinct_by, new_work_dir
from framekit.sources.versions import add_version, read_parts, write_part


def load_layouts(
    spark: SparkSession, paths: list[str], schema: StructType, keys: list[str], defaults: dict[str, object], table_dir: str | None = None
) -> DataFrame:
    """Load exports with different columns into one table of the declared ``schema``.

    Columns are matched by name.  One that an export lacks takes its default,
    or NULL without one; a NULL that the export holds stays NULL.  Rows with
    equal ``keys`` are copies and stored once.
    """
    absent = {field.name: defaults.get(field.name) for field in schema}
    exports = [fill_defaults(spark.read.parquet(path), absent) for path in paths]
    typed = [export.select(*[F.col(field.name).cast(field.dataType) for field in schema]) for export in exports]
    base = table_dir or new_work_dir(spark, "loaded-exports")
    part = {"data": write_part(distinct_by(reduce(DataFrame.unionByName, typed), keys), base)}
    add_version(spark, base, [part])
    return read_parts(spark, [part], schema)


def export_changes(old: DataFrame, new: DataFrame, key: str, shown: list[str]) -> DataFrame:
    """Rows that were added, removed or changed between two exports with the same columns and unique keys.

    NULL is a value like others.  Returns ``key``, ``change`` and both values of
    the ``shown`` columns, NULL where the row is absent.
    """
    rows = old.select(key, F.struct("*").alias("old")).join(new.select(key, F.struct("*").alias("new")), key, "full")
    same = reduce(lambda a, b: a & b, [equal_or_both_null(F.col("old")[c], F.col("new")[c]) for c in old.columns])
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~same, "changed")
    values = [F.col(side)[c].alias(f"{side}_{c}") for c in shown for side in ("old", "new")]
    return rows.select(key, change.alias("change"), *values).where("change IS NOT NULL")
