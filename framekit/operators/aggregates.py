"""Aggregates beyond the plain ones: percentiles, products, lists and JSON.

All are ordinary ``groupBy().agg()`` expressions, so Spark computes a partial
aggregate in every task before the shuffle; a key holding a third of the rows
costs one merge of sketches or lists, not a third of the rows in one task.
List and JSON aggregates return one value per group by definition; that value
lives in one task's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rank accuracy of the approximate percentile sketch (relative rank error 1/accuracy).
PERCENTILE_ACCURACY = 10_000
# Grid of percentiles read from one sketch to interpolate between neighbouring ranks.
GRID_STEPS = 1000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percentile_disc(c: Column | str, ps: list[float], accuracy: int = PERCENTILE_ACCURACY) -> Column:
    """Approximate discrete percentiles: observed values, as an array aligned with ``ps``."""
    return F.percentile_approx(_col(c), [float(p) for p in ps], accuracy)


def percentile_cont_parts(c: Column | str, accuracy: int = PERCENTILE_ACCURACY) -> tuple[Column, Column]:
    """The two aggregates needed by :func:`percentile_cont_from_parts`: a grid and a count."""
    x = _col(c).cast("double")
    grid = [i / GRID_STEPS for i in range(GRID_STEPS + 1)]
    return F.percentile_approx(x, grid, accuracy), F.count(x)


def percentile_cont_from_parts(grid: Column | str, n: Column | str, p: float) -> Column:
    """Interpolated percentile at ``p`` from a percentile grid and the value count.

    With ``h = p * (n - 1)``, the values at ranks ``floor(h)`` and ``ceil(h)``
    are read from the grid near share ``(rank + 0.5) / n`` and interpolated.
    """
    g = _col(grid)
    cnt = _col(n).cast("double")
    h = F.lit(float(p)) * (cnt - 1)
    lo = F.floor(h)
    hi = F.ceil(h)

    def at(rank: Column) -> Column:
        idx = F.least(F.greatest(F.round((rank + 0.5) / cnt * GRID_STEPS), F.lit(0)), F.lit(GRID_STEPS))
        return F.element_at(g, (idx + 1).cast("int"))

    v_lo = at(lo)
    v_hi = at(hi)
    return F.when(cnt > 0, v_lo + (h - lo) * (v_hi - v_lo))


def product(c: Column | str) -> Column:
    """Product of the non-NULL values as a double; zero and negatives count."""
    return F.product(_col(c).cast("double"))


def any_nonpositive(c: Column | str) -> Column:
    x = _col(c)
    return F.coalesce(F.max(F.when(x.isNotNull(), x <= 0)), F.lit(False))


def log_product(c: Column | str) -> Column:
    """Product as ``exp(sum(ln x))``; NULL when a non-NULL value is zero or negative."""
    x = _col(c).cast("double")
    return F.when(~any_nonpositive(c), F.exp(F.sum(F.when(x > 0, F.ln(x)))))


def list_agg(c: Column | str, sep: str = ",") -> Column:
    """Join the group's non-NULL values with ``sep`` in no set order."""
    return F.listagg(_col(c).cast("string"), F.lit(sep))


def list_agg_sorted(c: Column | str, sep: str = ",") -> Column:
    """Join the group's non-NULL values with ``sep``, ascending by code point."""
    return F.array_join(F.array_sort(F.collect_list(_col(c).cast("string"))), sep)


def json_array_sorted(value: Column | str, key: Column | str | None = None) -> Column:
    """JSON array of the group's non-NULL values, ordered by ``key`` (default the value)."""
    v = _col(value)
    if key is None:
        return F.to_json(F.array_sort(F.collect_list(v)))
    k = _col(key)
    pairs = F.array_sort(F.collect_list(F.when(v.isNotNull(), F.struct(k.alias("k"), v.alias("v")))))
    return F.to_json(F.transform(pairs, lambda x: x["v"]))


def json_rows(*fields: Column, order_by: Column | None = None) -> Column:
    """JSON array of objects, one per row; NULL members are left out.

    With ``order_by`` the objects are sorted by that value, otherwise their
    order is not fixed.
    """
    obj = F.struct(*fields)
    if order_by is None:
        return F.to_json(F.collect_list(obj))
    pairs = F.array_sort(F.collect_list(F.struct(order_by.alias("_k"), obj.alias("_o"))))
    return F.to_json(F.transform(pairs, lambda x: x["_o"]))


def json_object(key: Column | str, value: Column | str) -> Column:
    """One JSON object from key/value rows, keys ascending; NULL values stay.

    A NULL or repeated key fails the job.
    """
    k = _col(key)
    entries = F.array_sort(
        F.collect_list(
            F.struct(
                F.when(k.isNull(), F.raise_error(F.lit("NULL key in JSON object"))).otherwise(k).alias("k"),
                _col(value).alias("v"),
            )
        )
    )
    keys = F.transform(entries, lambda e: e["k"])
    return F.when(
        F.size(F.array_distinct(keys)) != F.size(keys), F.raise_error(F.lit("repeated key in JSON object"))
    ).otherwise(F.to_json(F.map_from_entries(entries)))


def join_key_aggregate(
    rows: DataFrame,
    per_key: DataFrame,
    key: str,
    key_counts: DataFrame,
    max_rows_per_task: int,
) -> DataFrame:
    """Attach a per-key aggregate to every row without one task holding a hot key's rows.

    Keys with more than ``max_rows_per_task`` rows (at most total /
    ``max_rows_per_task`` of them, collected as a list) take a broadcast join
    against only their own aggregate rows; the other keys take the ordinary
    shuffle join.  ``key_counts`` holds ``key`` and ``count`` (upper bounds are
    fine).
    """
    hot = [r[key] for r in key_counts.filter(F.col("count") > max_rows_per_task).select(key).collect()]
    if not hot:
        return rows.join(per_key, key)
    is_hot = F.col(key).isin(hot)
    hot_part = rows.filter(is_hot).join(F.broadcast(per_key.filter(is_hot)), key)
    cold_part = rows.filter(~is_hot).join(per_key.filter(~is_hot), key)
    return hot_part.unionByName(cold_part)
