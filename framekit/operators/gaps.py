"""Gap-free series per key, filled from the observed steps only.

``fill_gaps`` takes one row per key and *observed* time step and returns one
row per key and every step from the key's first to its last observed step.
The neighbour operator runs over the observed rows only: each learns the next
observed step (a lead) and the latest earlier non-NULL value of each carried
column.  The empty steps between two observed steps are then generated in
place from that one row (``sequence`` + ``explode``), already carrying the
value forward, so the full grid is never shuffled, sorted or joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framekit.operators import sequence as S
from framekit.sources.tables import reliable_checkpoint

_STEPS = {
    "hour": (lambda c, k: F.timestamp_add("HOUR", F.lit(k), c), "INTERVAL 1 HOUR"),
    "day": (lambda c, k: F.date_add(c, k), "INTERVAL 1 DAY"),
    "month": (lambda c, k: F.add_months(c, k), "INTERVAL 1 MONTH"),
}


def fill_gaps(
    observed: DataFrame,
    keys: list[str],
    time_col: str,
    unit: str,
    carry: list[str],
    zeros: dict[str, object] | None = None,
    key_counts: DataFrame | None = None,
    max_rows_per_task: int = S.DEFAULT_MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Complete each key's series of ``unit`` steps between its first and last observed step.

    Missing steps get the values in ``zeros`` (for example counts of 0) and
    NULL elsewhere.  For every column ``c`` in ``carry`` a column
    ``c + "_filled"`` holds ``c`` when it is not NULL, else the latest earlier
    non-NULL ``c`` of the key.  ``observed`` must hold one row per key and step.
    """
    if unit not in _STEPS:
        raise ValueError(f"unknown step unit {unit!r}")
    add, interval = _STEPS[unit]
    zeros = zeros or {}
    t = F.col(time_col)
    specs = [S.lead(time_col, 1, "_next")] + [S.prev_nonnull(c, f"_prev_{c}") for c in carry]
    seq = S.neighbours(observed, keys, [time_col], specs, max_rows_per_task, key_counts)
    filled = {f"{c}_filled": F.coalesce(F.col(c), F.col(f"_prev_{c}")) for c in carry}
    # The value carried into the gap after an observed step is that step's filled
    # value.  The observed rows are materialised once (one row per key and
    # observed step), so the raw input is read once for both branches below.
    seq = reliable_checkpoint(seq.withColumns(filled))
    out_cols = [*observed.columns, *filled]

    present = seq.select(*out_cols)
    has_gap = F.col("_next").isNotNull() & (F.col("_next") > add(t, 1))
    gap = seq.filter(has_gap).select(
        *keys,
        F.explode(F.sequence(add(t, 1), add(F.col("_next"), -1), F.expr(interval))).alias(time_col),
        *[F.col(name) for name in filled],
    )
    types = dict(observed.dtypes)
    missing: dict[str, Column] = {}
    for c in observed.columns:
        if c in keys or c == time_col:
            continue
        value = F.lit(zeros[c]) if c in zeros else F.lit(None)
        missing[c] = value.cast(types[c])
    gap = gap.withColumns(missing).select(*out_cols)
    return present.unionByName(gap)
