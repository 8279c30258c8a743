"""Minimax contiguous sharding of documents.

Texts are atomic groups ordered by their 64-bit hash.  The smallest capacity
at which a greedy left-to-right fill needs no more than the wanted number of
shards is found by binary search, and the order is cut there; a group above
that capacity stands alone.  A shard is
therefore a range of hashes: a document's shard follows from its own text and
a short list of cuts, without a join, and equal texts always share a shard.

The search never sees the groups themselves.  It works on sums over ranges of
hashes and asks for finer sums only where a cut may fall, so what the driver
holds depends on the number of shards and not on the number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from framekit.llm.keys import set_aside
from framekit.sources.tables import read_table, stored

#: Hash bits of the first, coarse sums, and how many each refinement adds.
FIRST_BITS = 14
MORE_BITS = 6

#: Spans above this part of a shard are refined before the search.
HEAVY_PART = 256

#: Documents that one task numbers at a time.
ROWS_PER_CELL = 1_000_000


class Span(NamedTuple):
    """Consecutive groups: lowest hash, hash bits that identify it, bytes, number of groups."""

    start: int
    bits: int
    size: int
    groups: int


def _reach(spans: list[Span], ends: list[int], capacity: int, shards: int, within: bool) -> tuple[bool, list[int]]:
    """Fill shards greedily; whether all fits, and the byte offsets of the cuts.

    A group above the capacity gets a shard of its own.  ``ends`` are running
    sums starting with 0.  A span of several groups is taken whole (``within``
    false: no exact fill gets less far) or cut at any byte (``within`` true:
    none gets further).
    """
    at, cuts = 0, []
    for _ in range(shards):
        target = at + capacity
        if target >= ends[-1]:
            return True, cuts
        i = bisect_right(ends, target) - 1
        if spans[i].groups > 1 and within:
            at = target
        elif spans[i].groups == 1 and ends[i] == at:
            at = ends[i + 1]
        else:
            at = ends[i]
        if at == ends[-1]:
            return True, cuts
        cuts.append(at)
    return False, cuts


def _smallest(spans: list[Span], ends: list[int], shards: int, within: bool, low: int) -> int:
    high = max(low, ends[-1])
    while low < high:
        middle = (low + high) // 2
        if _reach(spans, ends, middle, shards, within)[0]:
            high = middle
        else:
            low = middle + 1
    return low


def _even_cuts(spans: list[Span], ends: list[int], capacity: int, shards: int) -> list[int]:
    """Byte offsets of cuts that keep to the capacity and leave the shards as even as it allows.

    A greedy fill leaves what it saves to the last shard.  Each cut is therefore
    put nearest to an equal share of the rest, between the greedy cut and the
    first place from which the shards to the right can hold everything.
    """
    latest_fill = [ends[-1]]
    for _ in range(shards - 1):
        at = latest_fill[-1]
        i = bisect_left(ends, at)
        latest_fill.append(min(ends[bisect_left(ends, max(0, at - capacity))], ends[max(0, i - 1)]))
    large = [(end, s.size) for end, s in zip(ends, spans) if s.size > capacity]
    at, cuts = 0, []
    for left in range(shards - 1, 0, -1):
        ahead = [size for end, size in large if end >= at]
        share = (ends[-1] - at - sum(ahead)) / max(1, left + 1 - len(ahead))
        first, last = latest_fill[left], bisect_right(ends, at + capacity) - 1
        if ends[last] == at < ends[-1]:
            last += 1
        near = min(bisect_left(ends, at + share), last)
        if near and at + share - ends[near - 1] < ends[near] - at - share:
            near -= 1
        at = max(ends[near], first, at)
        cuts.append(at)
    return [cut for cut in cuts if cut < ends[-1]]


def _sums(groups: DataFrame, bits: int) -> list[Span]:
    rows = (
        groups.groupBy(F.shiftright("text_hash", 64 - bits).alias("block"))
        .agg(F.sum("size").alias("size"), F.count("*").alias("groups"))
        .collect()
    )
    return [Span(r["block"] << (64 - bits), bits, r["size"], r["groups"]) for r in rows]


def _refined(groups: DataFrame, spans: list[Span], coarse: set[int]) -> list[Span]:
    """``spans`` with those at the positions ``coarse`` replaced by sums over shorter ranges."""
    finer = []
    for bits in {spans[i].bits for i in coarse}:
        blocks = [spans[i].start >> (64 - bits) for i in coarse if spans[i].bits == bits]
        finer += _sums(groups.where(F.shiftright("text_hash", 64 - bits).isin(blocks)), min(64, bits + MORE_BITS))
    return sorted([s for i, s in enumerate(spans) if i not in coarse] + finer)


def minimax_cuts(groups: DataFrame, shards: int) -> tuple[int, list[int]]:
    """Smallest feasible shard capacity and the hashes at which shards 1, 2, ... start.

    ``groups`` has one row per atomic group: ``text_hash`` (its place in the
    order) and ``size``.  Groups above the capacity stand alone, so the largest
    shard is as small as it can be and one huge group leaves the others balanced.
    """
    spans = sorted(_sums(groups, FIRST_BITS))
    while True:
        ends = [0, *accumulate(s.size for s in spans)]
        heavy = {i for i, s in enumerate(spans) if s.groups > 1 and s.size * shards * HEAVY_PART > ends[-1]}
        if heavy:
            spans = _refined(groups, spans, heavy)
            continue
        low = _smallest(spans, ends, shards, True, 0)
        high = _smallest(spans, ends, shards, False, low)
        if low == high:
            break
        # The exact answer lies between: refine the spans its cuts may touch.
        earliest = _reach(spans, ends, low, shards, False)[1]
        latest = _reach(spans, ends, high, shards, True)[1]
        latest += [ends[-1]] * (len(earliest) - len(latest))
        spans = _refined(groups, spans, {
            i
            for a, b in zip(earliest, latest)
            for i in range(bisect_right(ends, a) - 1, min(bisect_right(ends, b), len(spans)))
            if spans[i].groups > 1
        })
    starts = {end: span.start for end, span in zip(ends, spans)}
    return high, [starts[cut] for cut in _even_cuts(spans, ends, high, shards)]


def _sized(df: DataFrame, text_col: str, overhead: int) -> list[Column]:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return [F.xxhash64(text).alias("text_hash"), (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size")]


def _shard(cuts: list[int]) -> Column:
    """Number of cuts at or below the hash."""
    if not cuts:
        return F.lit(0)
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col("text_hash")))


def _cuts_of(hashed: DataFrame, shards: int) -> list[int]:
    groups = stored(hashed.groupBy("text_hash").agg(F.sum("size").alias("size")), "shard-groups")
    return minimax_cuts(groups, shards)[1]


def with_shard(df: DataFrame, shards: int, text_col: str = "text", overhead: int = 8) -> DataFrame:
    """``df`` with a column ``shard`` from 0, balanced by bytes; equal texts share a shard.

    A row's size is the UTF-8 length of its text (NULL: 0) plus ``overhead``.
    A column ``shard`` that ``df`` already has is replaced.  Fewer groups than
    shards leave the last shards empty.
    """
    cuts = _cuts_of(df.select(*_sized(df, text_col, overhead)), shards)
    hashed = set_aside(df.drop("shard"), text_hash=F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))))
    return hashed.select("row.*", _shard(cuts).alias("shard"))


def sharded_rows(
    df: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", overhead: int = 8
) -> DataFrame:
    """Shard and position of every row: ``doc_id, size, text_crc32, shard, slot``.

    Shards are those of ``with_shard``.  Slots run from 0 without gaps inside a
    shard.  They are numbered in cells dealt by id and text, so neither a large
    group of copies nor a large shard meets in one task.  Rows equal in id and
    text are interchangeable and get different slots.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    hashed = stored(
        df.select(
            F.col(id_col).alias("doc_id"), *_sized(df, text_col, overhead), F.crc32(text).alias("text_crc32")
        ),
        "shard-rows",
    )
    cuts = _cuts_of(hashed, shards)
    cells = max(256, hashed.count() // ROWS_PER_CELL)
    placed = hashed.select(
        "*", _shard(cuts).alias("shard"), F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(cells)).alias("cell")
    )
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "cell").count().select(
        "shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")
    )
    inside = Window.partitionBy("shard", "cell").orderBy("doc_id", "text_hash")
    return (
        placed.withColumn("place", F.row_number().over(inside) - 1)
        .join(starts, ["shard", "cell"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot"))
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    rows = sharded_rows(read_table(spark, root, "documents", ["doc_id", "text"]), shards=24)
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
