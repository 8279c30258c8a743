"""Mixing document sources to target weights by Sainte-Lague apportionment.

The mix is made of blocks of equal numbers of words.  Blocks go to sources one
at a time, always to the source with the highest quotient ``target / (2q + 1)``
for the ``q`` blocks it already has, so every output shard gets an integer
quota per source and every prefix of the mix is balanced.  A source's documents
stand in a seeded order on a circle; its blocks are taken one after the other
from a seeded starting point and go round again when the quota exceeds the
source, so most documents are taken whole and repeats are spread evenly.
"""

from __future__ import annotations

import heapq
import json
import math
from collections.abc import Sequence
from itertools import cycle
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from framekit.llm.keys import row_key, set_aside
from framekit.sources.tables import read_table, stored

#: What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"

ROWS_PER_CELL = 1_000_000

SOURCE_SCHEMA = "source_no int, target double, quota long, offset long, shard_ends array<long>"


def capped_targets(sizes: Sequence[int], weights: Sequence[float], max_repeats: int) -> list[float]:
    """Words wanted per source: the total shared by weight, none above ``max_repeats`` times its size.

    What a cap cuts off is shared again among the other sources by weight.
    """
    targets = [0.0] * len(sizes)
    rest, uncapped = float(sum(sizes)), set(range(len(sizes)))
    while uncapped:
        unit = rest / sum(weights[i] for i in uncapped)
        over = {i for i in uncapped if unit * weights[i] > max_repeats * sizes[i]}
        for i in over or uncapped:
            targets[i] = float(max_repeats * sizes[i]) if over else unit * weights[i]
        rest -= sum(targets[i] for i in over)
        uncapped = uncapped - over if over else set()
    return targets


def sainte_lague(targets: Sequence[float], seats: int) -> list[int]:
    """Integer quotas that sum to ``seats``, by highest quotients; ties go to the first source."""
    total = sum(targets)
    if not total or seats <= 0:
        return [0] * len(targets)
    # Rounding with this divisor gives every source seats that it certainly wins.
    divisor = max(0.0, seats - len(targets) / 2 - 1) / total
    quotas = [math.floor(t * divisor + 0.5) if t and divisor else 0 for t in targets]
    queue = [(-t / (2 * q + 1), i) for i, (t, q) in enumerate(zip(targets, quotas)) if t]
    heapq.heapify(queue)
    for _ in range(seats - sum(quotas)):
        i = queue[0][1]
        quotas[i] += 1
        heapq.heapreplace(queue, (-targets[i] / (2 * quotas[i] + 1), i))
    return quotas


def shard_quotas(targets: Sequence[float], seats: int, shards: int) -> list[list[int]]:
    """Blocks per shard and source.

    Seats are apportioned up to the end of each shard.  More seats never cost a
    source one it had, so the differences are the shards' own quotas.
    """
    upto = [sainte_lague(targets, seats * k // shards) for k in range(shards + 1)]
    return [[b - a for a, b in zip(*pair)] for pair in zip(upto, upto[1:])]


def _overlap(start: Column, size: Column, low: Column | int, high: Column) -> Column:
    low = F.lit(low) if isinstance(low, int) else low
    return F.greatest(F.least(start + size, high) - F.greatest(start, low), F.lit(0))


def mixed(
    df: DataFrame,
    weights: Sequence[float],
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    max_repeats: int = 3,
    block_words: int = 256,
    shards: int = 8,
    seed: int = 17,
) -> DataFrame:
    """How many words of every document the mix takes, repeats counted.

    Returns ``doc_id, size, source_size, target, taken, first_shard, row_key``, one row
    per input row.  Sources weigh ``weights`` in turn, in code point order with
    NULL last, and share as many words as the table has.  ``taken`` is at most
    ``max_repeats`` times ``size``; ``first_shard`` is the output shard in which
    the document first appears, NULL if it is not taken.  A NULL text has no words.
    Blocks have ``block_words`` words, or as few as the smallest target, so that
    no small source is left out.  The driver holds one row per source.  The same rows always give the same mix.
    """
    spark = df.sparkSession
    rows = stored(
        df.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            row_key(id_col, text_col).alias("row_key"),
            F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "mix-rows",
    )
    sources = sorted(
        rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect(),
        key=lambda r: (r["source"] is None, r["source"] or ""),
    )
    sizes = [r["size"] for r in sources]
    turn = cycle(weights)
    targets = capped_targets(sizes, [next(turn) for _ in sources], max_repeats)
    block_words = max(1, min([block_words, *(round(target) for target in targets if target)]))
    quotas = shard_quotas(targets, round(sum(sizes) / block_words), shards)
    plan = []
    for i, r in enumerate(sources):
        ends, taken = [], 0
        for quota in quotas:
            taken += quota[i] * block_words
            ends.append(min(taken, max_repeats * r["size"]))
        offset = crc32(f"{seed}:{r['source']}".encode()) % max(1, r["size"])
        plan.append({
            "source": r["source"], "source_size": r["size"], "target": targets[i],
            "quota": ends[-1], "offset": offset, "shard_ends": ends,
        })
    schema = "array<struct<source string, source_size long, target double, quota long, offset long, shard_ends array<long>>>"
    planned = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(plan)), schema)))

    # Places on a source's circle: cells dealt by a seeded hash, numbered apart
    # and joined by their sums, so that a large source is spread over many tasks.
    cells = max(256, sum(r["rows"] for r in sources) // ROWS_PER_CELL)
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    dealt = rows.select("*", order.alias("rank"), F.pmod(order, F.lit(cells)).alias("cell"))
    before = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("source", "cell").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("of"), F.col("cell").alias("at"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start")
    )
    inside = (
        Window.partitionBy("source", "cell").orderBy("rank", "doc_id", "size", "row_key")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    placed = (
        dealt.withColumn("end", F.sum("size").over(inside))
        .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("cell") == F.col("at")))
        .select("doc_id", F.col("source").alias("from"), "row_key", "size", (F.col("start") + F.col("end") - F.col("size")).alias("place"))
        .join(F.broadcast(planned), F.col("from").eqNullSafe(F.col("source")))
    )
    circle = F.greatest("source_size", F.lit(1))
    start = F.pmod(F.col("place") - F.col("offset"), circle)
    rest = F.col("quota") % circle
    taken = (
        F.floor(F.col("quota") / circle) * F.col("size")
        + _overlap(start, F.col("size"), 0, rest)
        + _overlap(start, F.col("size"), circle, circle + rest)
    ).cast("long")
    first = F.when(start + F.col("size") > circle, F.lit(0)).otherwise(start)
    return placed.select("doc_id", "row_key", "size", "source_size", "target", taken.alias("taken"), first.alias("first"), "shard_ends").select(
        "doc_id", "size", "source_size", "target", "taken",
        F.when(F.col("taken") > 0, F.size(F.filter("shard_ends", lambda end: end <= F.col("first")))).alias("first_shard"),
        "row_key",
    )


def mixture(df: DataFrame, weights: Sequence[float], id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of ``df`` as the mix takes them: left out, once or repeated.

    A document at the edge of a quota is taken when at least half of it is.
    NULL, empty and blank texts have no words and are left out.
    """
    taken = mixed(df, weights, id_col, text_col, source_col).groupBy("row_key").agg(
        F.round(F.sum("taken") / F.greatest(F.sum("size"), F.lit(1))).cast("int").alias("copies")
    )
    rows = set_aside(df, row_key=row_key(id_col, text_col)).join(taken.where("copies > 0"), "row_key")
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """All documents mixed with source weights 1, 2, 3 in turn, none repeated more than three times."""
    return mixed(read_table(spark, root, "documents", ["doc_id", "text", "source"]), weights=(1, 2, 3)).drop("row_key")
