"""NULL-aware comparisons for filters.

``a = NULL`` is never true.  ``not_distinct`` treats two NULLs as equal and is
pushed to the Parquet scan as ``EqualNullSafe``; ``equal_or_both_null`` is the
older spelling of the same test.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(c)


def not_distinct(a, b) -> Column:
    """True when both are equal or both NULL."""
    return _col(a).eqNullSafe(_col(b))


def is_distinct(a, b) -> Column:
    """True when they differ or exactly one is NULL."""
    return ~_col(a).eqNullSafe(_col(b))


def equal_or_both_null(a, b) -> Column:
    """``a = b OR (a IS NULL AND b IS NULL)``; never NULL itself."""
    x, y = _col(a), _col(b)
    return F.coalesce(x == y, F.lit(False)) | (x.isNull() & y.isNull())
