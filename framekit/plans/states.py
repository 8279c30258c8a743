"""Jobs over the fixed list of states and their sales territories (``states``).

Territory names are dirty (spaces, case, accents, one NULL).  Lists and JSON
are built with ordinary aggregates; fuzzy scores run natively except
Jaro-Winkler, which is scored in a vectorised Python function on distinct
surviving pairs only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framekit.functions import convert as C
from framekit.operators import aggregates as A
from framekit.operators import fuzzy as Z
from framekit.plans.common import states


def territory_state_lists(spark: SparkSession, root: str) -> DataFrame:
    """Comma-separated state codes per territory as stored, in no set order."""
    return states(spark, root).groupBy("sales_territory").agg(A.list_agg("state_code", ",").alias("states_list"))


def territory_state_lists_ordered(spark: SparkSession, root: str) -> DataFrame:
    """Comma-separated state codes per territory as stored, ascending by code point."""
    return states(spark, root).groupBy("sales_territory").agg(A.list_agg_sorted("state_code", ",").alias("states_list"))


TERRITORY_STATE_LISTS_ORDERED_SQL = """
SELECT sales_territory, string_agg(state_code, ',' ORDER BY state_code) AS states_list FROM states GROUP BY sales_territory"""


def state_with_territory_list(spark: SparkSession, root: str) -> DataFrame:
    """Each state with the sorted list of all states of its territory; NULL territory matches nothing."""
    s = states(spark, root)
    lists = territory_state_lists_ordered(spark, root).filter(F.col("sales_territory").isNotNull())
    return s.join(lists, "sales_territory", "left").select("state_code", "sales_territory", "states_list")


STATE_WITH_TERRITORY_LIST_SQL = TERRITORY_STATE_LISTS_ORDERED_SQL.replace(
    "SELECT sales_territory,", "WITH g AS (SELECT sales_territory,"
) + ") SELECT s.state_code, s.sales_territory, g.states_list FROM states s LEFT JOIN g ON s.sales_territory = g.sales_territory"


def territory_key(c) -> F.Column:
    """Territory with white space trimmed at both ends and lower-cased; inner spaces stay."""
    x = F.regexp_replace(F.col(c) if isinstance(c, str) else c, "^[ \\t\\n\\r\\x0B\\f]+|[ \\t\\n\\r\\x0B\\f]+$", "")
    return F.lower(x)


def territory_lists_normalized(spark: SparkSession, root: str) -> DataFrame:
    """Sorted state lists per trimmed, lower-cased territory."""
    s = states(spark, root).withColumn("territory_key", territory_key("sales_territory"))
    return s.groupBy("territory_key").agg(
        A.list_agg_sorted("state_code", ",").alias("states_list"), F.count(F.lit(1)).alias("state_count")
    )


TERRITORY_LISTS_NORMALIZED_SQL = r"""
SELECT lower(regexp_replace(sales_territory, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')) AS territory_key,
       string_agg(state_code, ',' ORDER BY state_code) AS states_list, count(*) AS state_count
FROM states GROUP BY 1"""


def state_territory_map_json(spark: SparkSession, root: str) -> DataFrame:
    """One JSON object mapping every state code to its territory, codes ascending.

    A repeated or NULL code fails the job.
    """
    s = states(spark, root)
    g = s.agg(
        A.json_object("state_code", "sales_territory").alias("state_territory_map"),
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct("state_code").alias("_d"),
    )
    return g.select(
        F.when(F.col("_n") != F.col("_d"), F.raise_error(F.lit("repeated state code in territory map")))
        .otherwise(F.col("state_territory_map"))
        .alias("state_territory_map")
    )


def territory_base64_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Territory as base64 of its UTF-8 bytes, decoded back to bytes and text."""
    s = states(spark, root).select("state_code", "sales_territory")
    s = s.withColumn("encoded", C.base64_encode("sales_territory", "UTF-8"))
    s = s.withColumn("decoded_binary", C.base64_decode("encoded"))
    return s.withColumn("decoded_string", C.utf8_text("decoded_binary"))


TERRITORY_BASE64_ROUNDTRIP_SQL = """
SELECT state_code, sales_territory, to_base64(encode(sales_territory)) AS encoded,
       from_base64(to_base64(encode(sales_territory))) AS decoded_binary, sales_territory AS decoded_string FROM states"""


def territory_fuzzy_search(spark: SparkSession, root: str, probe: str = "Midwest", min_similarity: int = 10) -> DataFrame:
    """States whose territory resembles ``probe``: edit distance, edit similarity and
    Jaro-Winkler scores, best first."""
    s = states(spark, root).filter(F.col("sales_territory").isNotNull())
    return Z.fuzzy_search(s, "sales_territory", probe, min_similarity, tie_break="state_code").select(
        "state_code", "sales_territory", "edit_distance", "edit_similarity", "jaro_winkler"
    )


def territory_states_json(spark: SparkSession, root: str) -> DataFrame:
    """Per territory as stored (NULL left out), a JSON array of its states as objects, by code."""
    s = states(spark, root).filter(F.col("sales_territory").isNotNull())
    return s.groupBy("sales_territory").agg(
        A.json_rows(F.col("state_code"), F.col("state_name"), order_by=F.col("state_code")).alias("states_json")
    )
