"""Tables kept as versions in a folder.

Data is written to fresh places first.  A version is one record in the folder's
log that lists the parts which make up the table, so a job that stops between
the two leaves the table as it was, and data that no record lists is never
read.  Records only add up; earlier versions stay readable.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def versions(spark: SparkSession, base: str) -> list[dict]:
    """All records of the table below ``base``, oldest first; none if nothing was loaded yet."""
    try:
        records = spark.read.option("recursiveFileLookup", "true").text(f"{base}/log").collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted((json.loads(r["value"]) for r in records), key=lambda r: r["version"])


def write_part(df: DataFrame, base: str, purpose: str = "data") -> str:
    """Write rows to a fresh place below ``base``; they count once a version lists them."""
    path = f"{base}/{purpose}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return path


def add_version(spark: SparkSession, base: str, parts: list[dict], **notes: str) -> dict:
    """Make ``parts`` (each with the path of its ``data``) the current version, with further entries for its readers."""
    earlier = versions(spark, base)
    record = {"version": earlier[-1]["version"] + 1 if earlier else 1, "parts": parts, **notes}
    spark.createDataFrame([(json.dumps(record),)], "value string").coalesce(1).write.text(f"{base}/log/{record['version']:08d}-{uuid.uuid4().hex}")
    return record


def read_version(spark: SparkSession, base: str, schema: str, version: int | None = None) -> DataFrame | None:
    """The table as of a version, by default the latest; None if there is none."""
    found = [r for r in versions(spark, base) if version in (None, r["version"])]
    return read_parts(spark, found[-1]["parts"], schema) if found else None


def read_parts(spark: SparkSession, parts: list[dict], schema: str) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[part["data"] for part in parts])
