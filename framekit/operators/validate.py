"""Validate-then-write building blocks for staged loads.

Checks return *violations*: one row per offending row and rule, naming the
batch, line, column, value and rule.  A whole batch is rejected when any of its
rows breaks a rule.  Only counts ever reach the driver.

Whether a batch may store a key depends on which earlier batches were
accepted.  Only *contested* keys matter, those that two or more otherwise valid
batches offer.  Batches that share such keys, also through others, form a
connected set, and each set is decided in the order of its batches by one task,
so a long chain of conflicts takes no more jobs than a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from framekit.functions.text import utf16_units
from framekit.operators.aggregates import join_key_aggregate
from framekit.operators.graph import connected_components
from framekit.sources.tables import reliable_checkpoint

#: Contested keys that one task decides without looking for connected sets first.
MOST_ROWS_TOGETHER = 1_000_000

VIOLATION_COLUMNS = ["batch_id", "line_no", "column", "value", "rule"]


def fit_width(c: Column | str, width: int) -> Column:
    """Text that fits ``width`` UTF-16 code units once trailing spaces beyond it are cut.

    Text whose excess is only trailing spaces is cut to exactly ``width``;
    longer text is returned unchanged (and fails :func:`too_wide`).
    """
    x = F.col(c) if isinstance(c, str) else c
    trimmed = F.rtrim(x)
    cut = F.rpad(trimmed, (F.length(trimmed) + F.lit(width) - utf16_units(trimmed)).cast("int"), " ")
    return F.when(utf16_units(x) <= width, x).when(utf16_units(trimmed) <= width, cut).otherwise(x)


def too_wide(c: Column | str, width: int) -> Column:
    x = F.col(c) if isinstance(c, str) else c
    return utf16_units(x) > width


def violation(column: str, value: Column, rule: str, when: Column) -> Column:
    return F.when(
        when, F.struct(F.lit(column).alias("column"), value.cast("string").alias("value"), F.lit(rule).alias("rule"))
    )


def with_checks(df: DataFrame, checks: list[Column]) -> DataFrame:
    """Attach the array of failed checks (column ``_violations``) to every row."""
    return df.withColumn("_violations", F.filter(F.array(*checks), lambda x: x.isNotNull()))


def explode_violations(df: DataFrame, checks: list[Column] | None = None) -> DataFrame:
    """One row per (row, failed check), from rows carrying ``_violations`` (or ``checks``)."""
    if checks is not None:
        df = with_checks(df, checks)
    v = df.select("batch_id", "line_no", F.explode("_violations").alias("_v"))
    return v.select("batch_id", "line_no", "_v.column", "_v.value", "_v.rule")


def resolve_key_conflicts(
    members: DataFrame, stored_keys: DataFrame | None = None, key: str = "test_id"
) -> DataFrame:
    """Decide which batches may store their keys.

    ``members`` holds one row per (key, batch_id) of batches that pass all
    row-level checks.  A batch is rejected when any of its keys is already
    stored (``stored_keys``) or stored by an earlier accepted batch.  Returns
    one row per rejected batch with the blocking ``key`` value.
    """
    members = members.select(key, "batch_id").distinct()
    rejected_stored = None
    if stored_keys is not None:
        blocked = members.join(stored_keys.select(key).distinct(), key, "left_semi")
        rejected_stored = blocked.groupBy("batch_id").agg(F.min(key).alias(key))
        members = members.join(rejected_stored.select("batch_id"), "batch_id", "left_anti")

    offers = members.groupBy(key).agg(F.count(F.lit(1)).alias("count"), F.min("batch_id").alias("first")).where("count > 1")
    offers = reliable_checkpoint(offers)
    contested = reliable_checkpoint(join_key_aggregate(members, offers.select(key, "first"), key, offers.select(key, "count"), MOST_ROWS_TOGETHER))
    rejected = decided_in_order(contested, key)
    return rejected if rejected_stored is None else rejected.unionByName(rejected_stored)


def decided_in_order(contested: DataFrame, key: str) -> DataFrame:
    """Rejected batches with the smallest key that an accepted earlier batch holds.

    ``contested`` has ``key``, ``batch_id`` and the ``first`` batch that offers
    the key.  Few rows are decided as one set; more are divided into connected
    sets first.  A task keeps the taken keys of one set.
    """
    if contested.count() <= MOST_ROWS_TOGETHER:
        sets = contested.withColumn("component", F.lit(0).cast("long"))
    else:
        links = contested.select(F.col("batch_id").alias("a"), F.col("first").alias("b"))
        sets = contested.join(connected_components(contested, links, "batch_id"), "batch_id")
    sets = sets.select("component", "batch_id", key).repartition("component").sortWithinPartitions("component", "batch_id", key)

    def decide(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for table in tables for row in zip(*(column.to_pylist() for column in table.columns)))
        current, taken = None, set()
        for (component, batch), own in groupby(rows, key=lambda row: row[:2]):
            if component != current:
                current, taken = component, set()
            offered = [row[2] for row in own]
            blocked = next((k for k in offered if k in taken), None)
            if blocked is None:
                taken.update(offered)
            else:
                yield pa.RecordBatch.from_pydict({"batch_id": [batch], key: [blocked]}, arrow_schema)

    result = contested.select("batch_id", key).schema
    arrow_schema = to_arrow_schema(result)
    return sets.mapInArrow(decide, result)
