"""Preparing a training corpus: from raw documents to balanced shards.

Every stage takes the documents that the stage before it kept and returns a
table with the same columns; the last one adds the shard.  Stages are written
to the session's shared work folder one by one, so a lost executor never costs
more than the tasks it was running.

    from corpus_pipeline import run
    run(spark, "/data/feeds").write.partitionBy("shard").parquet("/data/corpus")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framekit.llm.decontaminate import without_leaks
from framekit.llm.keys import set_aside
from framekit.llm.language import UNDETERMINED, learned, with_language
from framekit.llm.mixing import mixture
from framekit.llm.sharding import with_shard
from framekit.llm.simhash import without_near_duplicates
from framekit.sources.tables import read_table, stored

SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 24


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents whose language cannot be told: those without any letter."""
    texts = set_aside(docs, text=F.col("text"))
    return with_language(texts, learned(docs)).where(f"lang_pred <> '{UNDETERMINED}'").select("row.*")


def near_duplicates_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark", ["item_id", "text"]))


def sources_mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents from every source by its weight, repeating small sources at most three times."""
    return mixture(docs, SOURCE_WEIGHTS)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents to shards of nearly equal bytes."""
    return with_shard(docs, SHARDS)


STAGES = [
    ("language identification", in_known_language),
    ("near-duplicate removal", near_duplicates_removed),
    ("benchmark decontamination", decontaminated),
    ("source mixing", sources_mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
