"""Clustering ship-city spellings by similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framekit.operators.graph import connected_components, similar_links
from framekit.plans.orders import city_name_normalize


def city_clusters(keys: DataFrame, col: str = "city_key", min_similarity: int = 80) -> DataFrame:
    """Clusters of keys joined transitively by edit similarity >= ``min_similarity``.

    Returns ``col``, ``cluster_key`` (the cluster's smallest key by code point)
    and ``cluster_size``.
    """
    vals = keys.select(F.col(col).alias("v")).filter(F.col("v").isNotNull()).distinct()
    edges = similar_links(vals, "v", min_similarity)
    comp = connected_components(vals, edges, "v")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("v").alias(col), F.col("component").alias("cluster_key"), "cluster_size"
    )


def city_name_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Normalised ship-city keys grouped into clusters of similar spellings."""
    return city_clusters(city_name_normalize(spark, root).select("city_key"))
