"""Neighbours in an ordered sequence: lag, lead and carry-forward, skew-safe.

``neighbours`` adds, for every row, values taken from earlier or later rows of
the same key (or of the whole table when there is no key) in a given order:

* ``lag(col, n)`` / ``lead(col, n)``: the value n rows before / after;
* ``prev_nonnull(col)`` / ``next_nonnull(col)``: the nearest earlier / later
  non-NULL value, which carries an observation forward or backward;
* ``running_sum(col)``: the running total from the first row.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, and a
window with no key sends the whole table to one task.  When one key may hold a
third of all rows that task never finishes.  This operator therefore:

1. counts rows per key with a partial aggregate and marks keys above
   ``max_rows_per_task`` as hot (at most ``total / max_rows_per_task`` keys,
   so the list is small);
2. splits the rows of hot keys into ranges of the keys and the whole order,
   whose bounds Spark samples.  A large key gets ranges in proportion to its
   rows, and rows that tie in the first order columns are split like others;
3. runs the window per key and range and fixes the rows near the edges with a
   carry: the first and last few values of each range are summarised (a handful
   of rows per range), neighbouring summaries are combined with a window over
   that small table, and the result is joined back.  A range follows its
   predecessor without overlap, so that table has at most one row per range and
   one per hot key; it is broadcast only while this sum is small.

Rows of other keys take the ordinary window path.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from framekit.sources.tables import stored

# Default largest number of rows one window task should hold.
DEFAULT_MAX_ROWS_PER_TASK = 5_000_000
# Carry tables that may have more rows than this are joined by shuffle instead of broadcast.
MAX_BROADCAST_ROWS = 200_000


@dataclass(frozen=True)
class Spec:
    """One neighbour value to compute."""

    out: str
    kind: str  # lag, lead, prev_nonnull, next_nonnull
    col: str
    n: int = 1


def lag(col: str, n: int = 1, out: str | None = None) -> Spec:
    return Spec(out or f"{col}_lag{n}", "lag", col, n)


def lead(col: str, n: int = 1, out: str | None = None) -> Spec:
    return Spec(out or f"{col}_lead{n}", "lead", col, n)


def prev_nonnull(col: str, out: str | None = None) -> Spec:
    return Spec(out or f"{col}_prev_nonnull", "prev_nonnull", col, 1)


def next_nonnull(col: str, out: str | None = None) -> Spec:
    return Spec(out or f"{col}_next_nonnull", "next_nonnull", col, 1)


def running_sum(col: str, out: str | None = None) -> Spec:
    """Sum of the non-NULL values from the first row through this one (NULL while all are NULL)."""
    return Spec(out or f"{col}_running_sum", "running_sum", col, 1)


def _split_by_key(df: DataFrame, keys: list[str], chosen: list[Row]) -> tuple[DataFrame, DataFrame]:
    """Rows of the chosen keys, and all others; NULL is a key like any other."""
    schema = StructType([StructField(f"_chosen_{k}", df.schema[k].dataType) for k in keys])
    listed = F.broadcast(df.sparkSession.createDataFrame([tuple(r[k] for k in keys) for r in chosen], schema))
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_chosen_{k}")) for k in keys])
    return df.join(listed, same, "left_semi"), df.join(listed, same, "left_anti")


def in_ranges(df: DataFrame, order: list[str], ranges: int) -> DataFrame:
    """``df`` with ``_bucket``, the number of the row's range in ``order``; ranges hold about equally many rows."""
    dealt = df.repartitionByRange(ranges, *[F.col(c).asc_nulls_first() for c in order])
    # The bounds are sampled anew in every run of the plan, so the result is written.
    return stored(dealt.withColumn("_bucket", F.spark_partition_id()), "sequence-ranges")


def _local_values(specs: list[Spec], part: list[Column], order: list[str]) -> dict[str, Column]:
    w = Window.partitionBy(*part).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    # A frame that reaches to the end is scanned anew for every row; in reverse order it grows by one row instead.
    back = Window.partitionBy(*part).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    reverse = any(s.kind == "next_nonnull" for s in specs)
    out = {}
    for s in specs:
        c = F.col(s.col)
        if s.kind == "lag":
            out[s.out] = F.lag(c, s.n).over(w)
        elif s.kind == "lead":
            out[s.out] = F.lag(c, s.n).over(back) if reverse else F.lead(c, s.n).over(w)
        elif s.kind == "prev_nonnull":
            out[s.out] = F.last(c, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
        elif s.kind == "next_nonnull":
            out[s.out] = F.last(c, ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, -1))
        elif s.kind == "running_sum":
            out[s.out] = F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, 0))
        else:
            raise ValueError(f"unknown neighbour kind {s.kind!r}")
    return out


def neighbours(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    specs: list[Spec],
    max_rows_per_task: int = DEFAULT_MAX_ROWS_PER_TASK,
    key_counts: DataFrame | None = None,
    total_rows: int | None = None,
) -> DataFrame:
    """Add the neighbour values described by ``specs`` to every row of ``df``.

    ``order`` must be a total order within each key (for example ending in a
    unique id); all order columns sort ascending with NULL first.

    ``key_counts`` (the key columns plus ``count``) or ``total_rows`` may give
    row counts, or upper bounds of them, that are cheaper to get than counting
    ``df`` (for example from the raw feed before deduplication); they only
    decide which keys are split.
    """
    if not order:
        raise ValueError("an order is required")
    for s in specs:
        if s.n < 1:
            raise ValueError("offsets start at 1")
    order_cols = [F.col(c).asc_nulls_first() for c in order]

    if keys:
        counts = key_counts if key_counts is not None else df.groupBy(*keys).count()
        hot_rows = counts.filter(F.col("count") > max_rows_per_task).collect()  # at most total / max_rows_per_task keys
    else:
        total = total_rows if total_rows is not None else df.count()
        hot_rows = [] if total <= max_rows_per_task else [None]

    if not hot_rows:
        return df.withColumns(_local_values(specs, [F.col(k) for k in keys], order))

    if keys:
        total_hot = sum(r["count"] for r in hot_rows)
        hot, cold = _split_by_key(df, keys, hot_rows)
    else:
        total_hot, hot, cold = total, df, None

    n_buckets = max(2, 2 * math.ceil(total_hot / max_rows_per_task))
    hot = in_ranges(hot, [*keys, *order], n_buckets)

    part = [F.col(k) for k in keys] + [F.col("_bucket")]
    w = Window.partitionBy(*part).orderBy(*order_cols)
    w_all = Window.partitionBy(*part)
    hot = hot.withColumns(_local_values(specs, part, order)).withColumns(
        {"_rn": F.row_number().over(w), "_cnt": F.count(F.lit(1)).over(w_all)}
    )
    local_types = dict(hot.dtypes)

    lag_specs = [s for s in specs if s.kind == "lag"]
    lead_specs = [s for s in specs if s.kind == "lead"]
    n_lag = max([s.n for s in lag_specs], default=0)
    n_lead = max([s.n for s in lead_specs], default=0)
    lag_cols = sorted({s.col for s in lag_specs})
    lead_cols = sorted({s.col for s in lead_specs})
    prev_cols = sorted({s.col for s in specs if s.kind == "prev_nonnull"})
    next_cols = sorted({s.col for s in specs if s.kind == "next_nonnull"})
    sum_cols = sorted({s.col for s in specs if s.kind == "running_sum"})

    # Summary: a few values at each end of every bucket.
    aggs = [F.count(F.lit(1)).alias("_size")]
    if n_lag:
        tail = F.struct(F.col("_rn"), *[F.col(c) for c in lag_cols])
        aggs.append(F.array_sort(F.collect_list(F.when(F.col("_rn") > F.col("_cnt") - n_lag, tail))).alias("_tail"))
    if n_lead:
        head = F.struct(F.col("_rn"), *[F.col(c) for c in lead_cols])
        aggs.append(F.array_sort(F.collect_list(F.when(F.col("_rn") <= n_lead, head))).alias("_head"))
    for c in prev_cols:
        aggs.append(F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("_rn"))).alias(f"_last_{c}"))
    for c in next_cols:
        aggs.append(F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("_rn"))).alias(f"_first_{c}"))
    for c in sum_cols:
        aggs.append(F.sum(F.col(c)).alias(f"_total_{c}"))
    summary = hot.groupBy(*part).agg(*aggs)

    ws = Window.partitionBy(*[F.col(k) for k in keys]).orderBy("_bucket")
    ws_back = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(F.desc("_bucket"))
    carry_cols = {}
    if n_lag:
        # Every bucket holds at least one row, so n earlier buckets hold n rows.
        prev_tails = [F.coalesce(F.lag("_tail", i).over(ws), F.array()) for i in range(n_lag, 0, -1)]
        carry_cols["_carry_tail"] = F.concat(*prev_tails) if len(prev_tails) > 1 else prev_tails[0]
    if n_lead:
        next_heads = [F.coalesce(F.lead("_head", i).over(ws), F.array()) for i in range(1, n_lead + 1)]
        carry_cols["_carry_head"] = F.concat(*next_heads) if len(next_heads) > 1 else next_heads[0]
    for c in prev_cols:
        carry_cols[f"_carry_last_{c}"] = F.last(f"_last_{c}", ignorenulls=True).over(
            ws.rowsBetween(Window.unboundedPreceding, -1)
        )
    for c in next_cols:
        carry_cols[f"_carry_first_{c}"] = F.last(f"_first_{c}", ignorenulls=True).over(
            ws_back.rowsBetween(Window.unboundedPreceding, -1)
        )
    for c in sum_cols:
        carry_cols[f"_carry_sum_{c}"] = F.sum(f"_total_{c}").over(ws.rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.withColumns(carry_cols).select(
        *[F.col(k).alias(f"_of_{k}") for k in keys], F.col("_bucket").alias("_at"), *carry_cols.keys()
    )
    # Without keys the window above runs in one task, over one row per bucket only.
    if len(hot_rows) + n_buckets <= MAX_BROADCAST_ROWS:
        carry = F.broadcast(carry)
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    fixed = hot.join(carry, reduce(Column.__and__, same, F.col("_bucket") == F.col("_at")), "left")

    fixes = {}
    for s in specs:
        local = F.col(s.out)
        if s.kind == "lag":
            # Needed when rn <= n: the (n - rn + 1)-th value from the end of the carried tail.
            idx = -(F.lit(s.n) - F.col("_rn") + 1)
            from_carry = F.try_element_at(F.col("_carry_tail"), idx.cast("int"))[s.col]
            fixes[s.out] = F.when(F.col("_rn") <= s.n, from_carry).otherwise(local)
        elif s.kind == "lead":
            idx = F.col("_rn") + F.lit(s.n) - F.col("_cnt")
            from_carry = F.try_element_at(F.col("_carry_head"), idx.cast("int"))[s.col]
            fixes[s.out] = F.when(F.col("_rn") + s.n > F.col("_cnt"), from_carry).otherwise(local)
        elif s.kind == "prev_nonnull":
            fixes[s.out] = F.coalesce(local, F.col(f"_carry_last_{s.col}"))
        elif s.kind == "next_nonnull":
            fixes[s.out] = F.coalesce(local, F.col(f"_carry_first_{s.col}"))
        else:
            before = F.col(f"_carry_sum_{s.col}")
            fixes[s.out] = F.when(local.isNull() & before.isNull(), local).otherwise(
                F.coalesce(local, F.lit(0)) + F.coalesce(before, F.lit(0))
            ).cast(local_types[s.out])
    fixed = fixed.withColumns(fixes).select(*df.columns, *[s.out for s in specs])

    if cold is None:
        return fixed
    cold = cold.withColumns(_local_values(specs, [F.col(k) for k in keys], order)).select(*df.columns, *[s.out for s in specs])
    return cold.unionByName(fixed)
