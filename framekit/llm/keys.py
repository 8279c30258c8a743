"""Carrying decisions made on narrow tables back to whole rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Text that names a row by its text and id; only rows equal in both share it, and NULLs count."""
    return F.concat_ws(":", F.xxhash64(text_col), id_col)


def set_aside(df: DataFrame, **columns: Column) -> DataFrame:
    """The given columns beside whole rows of ``df`` in the one column ``row``.

    No column of ``df`` can then clash with those that a step adds;
    ``select("row.*")`` gives the rows back unchanged.
    """
    return df.select(F.struct("*").alias("row"), *[column.alias(name) for name, column in columns.items()])
