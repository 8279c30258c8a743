"""Reading the raw feeds and giving jobs a place to write.

Every feed is one Parquet dataset per table below a root folder.  Readers
select only the columns a job needs, so Parquet column pruning and filter
pushdown apply.  Feeds that resend rows as exact copies are reduced to one row
per key with ``dropDuplicates``, which Spark plans as a partial (map-side)
aggregate followed by one shuffle on the key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read a table, optionally only the given columns."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def distinct_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, for feeds whose rows with equal keys are identical copies."""
    return df.dropDuplicates(keys)


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs may write to: the session's checkpoint folder.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (or set
    with ``SparkContext.setCheckpointDir``); every executor can reach it.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
            root = sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        # A local-mode session runs on one machine, so a private folder is shared
        # by all of its executors; set it once as the session's checkpoint folder.
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="framekit-work-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach"
        )
    return root.rstrip("/")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Survives the loss of executors, unlike a local checkpoint.
    """
    work_root(df.sparkSession)
    # Writing a reliable checkpoint re-runs the plan after the eager pass unless
    # the rows are kept; keep them only for the duration of the write.
    kept = df.persist()
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared work folder for one run of a job."""
    return f"{work_root(spark)}/framekit/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared work folder and read it back.

    Cuts the lineage, so a lost executor costs only the tasks it was running,
    and lets several later passes read a narrow result instead of its inputs.
    The order of rows is not kept.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
