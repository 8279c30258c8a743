"""Fuzzy string scores over a column: edit distance, edit similarity, Jaro-Winkler.

Edit distance and similarity are Spark built-ins evaluated on the JVM.
Jaro-Winkler has no built-in; it runs in an Arrow-batched pandas function,
and only on the distinct values that survive the native similarity filter.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

# Jaro-Winkler parameters: common prefix of up to 4, scale 0.1, boost only above 0.7.
JW_PREFIX = 4
JW_SCALE = 0.1
JW_BOOST_THRESHOLD = 0.7


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def edit_distance(a: Column | str, b: Column | str) -> Column:
    """Levenshtein distance: insert, delete and substitute each cost 1."""
    return F.levenshtein(_col(a), _col(b))


def edit_similarity(a: Column | str, b: Column | str) -> Column:
    """``round(100 * (m - distance) / m)`` half away from zero, m the longer length; 100 for two empty strings.

    Integer arithmetic keeps the rounding exact.
    """
    x, y = _col(a), _col(b)
    m = F.greatest(F.length(x), F.length(y)).cast("long")
    d = edit_distance(x, y).cast("long")
    return F.when(m == 0, F.lit(100)).otherwise(F.floor((200 * (m - d) + m) / (2 * m))).cast("int")


def jaro_winkler_score(a: str | None, b: str | None) -> int | None:
    """Jaro-Winkler similarity of two strings as an integer 0..100, case-sensitive by code point."""
    if a is None or b is None:
        return None
    if not a or not b:
        return 0
    la, lb = len(a), len(b)
    window = max(0, max(la, lb) // 2 - 1)
    a_used = [False] * la
    b_used = [False] * lb
    matches = 0
    for i, ch in enumerate(a):
        lo, hi = max(0, i - window), min(lb, i + window + 1)
        for j in range(lo, hi):
            if not b_used[j] and b[j] == ch:
                a_used[i] = b_used[j] = True
                matches += 1
                break
    if matches == 0:
        return 0
    a_m = [a[i] for i in range(la) if a_used[i]]
    b_m = [b[j] for j in range(lb) if b_used[j]]
    transpositions = sum(1 for x, y in zip(a_m, b_m) if x != y) / 2
    jaro = (matches / la + matches / lb + (matches - transpositions) / matches) / 3
    if jaro > JW_BOOST_THRESHOLD:
        prefix = 0
        for x, y in zip(a[:JW_PREFIX], b[:JW_PREFIX]):
            if x != y:
                break
            prefix += 1
        jaro = jaro + prefix * JW_SCALE * (1 - jaro)
    return int(_round_half_away(100 * jaro))


def _round_half_away(x: float) -> int:
    return int(x + 0.5) if x >= 0 else -int(-x + 0.5)


@F.pandas_udf(IntegerType())
def jaro_winkler(a: pd.Series, b: pd.Series) -> pd.Series:
    """Arrow-batched Jaro-Winkler score (0..100) of two string columns."""
    out = [jaro_winkler_score(x, y) for x, y in zip(a.where(a.notna(), None), b.where(b.notna(), None))]
    return pd.Series(out, dtype="Int32")


def fuzzy_search(df: DataFrame, col: str, probe: str, min_similarity: int, tie_break: str) -> DataFrame:
    """Rows whose ``col`` has edit similarity above ``min_similarity`` to ``probe``,
    with all three scores, best first (ties by ``tie_break``)."""
    p = F.lit(probe)
    scored = df.withColumns(
        {"edit_distance": edit_distance(col, p), "edit_similarity": edit_similarity(col, p)}
    ).filter(F.col("edit_similarity") > min_similarity)
    distinct_values = scored.select(col).distinct().withColumn("jaro_winkler", jaro_winkler(F.col(col), p))
    res = scored.join(distinct_values, col, "left")
    return res.orderBy(F.col("edit_similarity").desc(), F.col(tie_break).asc())
