"""Comparing a Spark result with the result of SQL run by DuckDB, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "sales_orders",
    "order_details",
    "water_samples",
    "large_values",
    "order_notes",
    "stage_batches",
    "stage_updates",
    "states",
    "basins",
    "documents",
]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        if os.path.exists(f"{root}/{t}.parquet"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{round(v, places):.10g}") + 0.0
    if isinstance(v, decimal.Decimal):
        return float(f"{round(float(v), places):.10g}") + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def _numeric(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        return float(v)
    return norm(v)


def assert_same(spark_df, root: str, sql: str, places: int = 6, columns: list[str] | None = None) -> int:
    scols, srows = spark_rows(spark_df)
    dcols, drows = duckdb_rows(root, sql)
    assert [c.lower() for c in scols] == [c.lower() for c in dcols], (scols, dcols)
    if columns is not None:
        idx = [scols.index(c) for c in columns]
        srows = [tuple(r[i] for i in idx) for r in srows]
        drows = [tuple(r[i] for i in idx) for r in drows]
    a = sorted(((tuple(norm(v, places) for v in r), tuple(_numeric(v) for v in r)) for r in srows), key=lambda p: _key(p[0]))
    b = sorted(((tuple(norm(v, places) for v in r), tuple(_numeric(v) for v in r)) for r in drows), key=lambda p: _key(p[0]))
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for (_, x), (_, y) in zip(a, b):
        assert len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)), f"spark {x} != duckdb {y}"
    return len(a)


def assert_same_large(spark, spark_df, root: str, sql: str, places: int = 6) -> None:
    """Like :func:`assert_same` for results too large to compare in Python.

    DuckDB writes its result to Parquet; Spark reads it back, both sides are
    cast to the job's schema with doubles rounded, and ``exceptAll`` must be
    empty both ways.
    """
    import tempfile

    from pyspark.sql import functions as F

    out = tempfile.mkdtemp(prefix="framekit-ref-") + "/ref.parquet"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    con.execute(f"COPY ({sql}) TO '{out}' (FORMAT PARQUET)")
    con.close()
    ref = spark.read.parquet(out)

    def shaped(df):
        cols = []
        for name, typ in spark_df.dtypes:
            c = F.col(name).cast(typ)
            if typ in ("double", "float"):
                c = F.round(c, places)
            cols.append(c.alias(name))
        return df.select(*cols)

    a, b = shaped(spark_df), shaped(ref)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0
