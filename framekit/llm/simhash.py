"""Near-duplicates by SimHash with bit-sliced comparison.

Texts whose fingerprints differ in few bits are linked, and linked texts form
groups, however long the chain.  Only distinct fingerprints are compared.  If
two of them differ in at most d bits, then of 2d parts of the fingerprint d are
equal, so each fingerprint is filed once for every choice of d parts and meets
its partners there.  A bucket above ``BUCKET`` fingerprints is filed anew by
more bits in the same way, until every bucket is small; no link is lost.

Buckets are compared bit by bit: 64 fingerprints stand in 64 vertical bit
planes, so one operation on machine words updates 64 distances held in
carry-save counters, and a comparison is given up once all 64 exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from framekit.llm.keys import row_key, set_aside
from framekit.operators.graph import connected_components
from framekit.sources.tables import read_table, stored

SHINGLE_WORDS = 3
MAX_BITS = 3

#: Most fingerprints compared as one bucket; three filings leave 8 free bits, so at most 256 values.
BUCKET = 256

ALL = np.uint64(2**64 - 1)
ONE = np.uint64(1)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: each bit as in most of its shingles' XXH64 hashes (seed 42).

    A-Z are lower-cased, words are parted by ASCII white space and joined by
    single spaces.  A text shorter than a shingle is one; no words give 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), 42) for i in range(shingles)), np.uint64, shingles
    )
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64)
    return int.from_bytes(np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > shingles).tobytes(), "big")


def with_fingerprint(df: DataFrame, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``df`` with the column ``fingerprint`` (as a signed long) in place of the text."""
    place = df.columns.index(text_col)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text, shingle_words) for text in batch.column(place).to_pylist()], np.uint64)
            columns = [c for i, c in enumerate(batch.columns) if i != place]
            names = [n for i, n in enumerate(batch.schema.names) if i != place]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(prints.view(np.int64))], [*names, "fingerprint"])

    return df.mapInArrow(hashed, StructType([*(f for f in df.schema if f.name != text_col), StructField("fingerprint", LongType())]))


def _signed(bits: int) -> int:
    return bits - 2**64 if bits >= 2**63 else bits


def finer_masks(mask: int, max_bits: int) -> list[int]:
    """Masks that file a fingerprint by more bits than ``mask``, one for every choice of half the parts."""
    free = [b for b in range(64) if not mask >> b & 1]
    parts = [sum(1 << b for b in free[i :: 2 * max_bits]) for i in range(2 * max_bits)]
    return [reduce(int.__or__, chosen, mask) for chosen in combinations(parts, max_bits)]


def buckets(prints: DataFrame, max_bits: int) -> DataFrame:
    """``mask, key, fingerprint``: every pair within ``max_bits`` bits shares a bucket of bounded size."""
    spark = prints.sparkSession
    masks = finer_masks(0, max_bits)
    filed = prints.select(F.explode(F.array(*(F.lit(_signed(m)) for m in masks))).alias("mask"), "fingerprint")
    small = []
    while True:
        filed = filed.select("mask", F.col("mask").bitwiseAND(F.col("fingerprint")).alias("key"), "fingerprint")
        large = stored(filed.groupBy("mask", "key").count().where(F.col("count") > BUCKET).select("mask", "key"), "simhash-buckets")
        if any(m == 2**64 - 1 for m in masks) or not large.limit(1).count():
            return reduce(DataFrame.unionByName, [*small, filed])
        small.append(filed.join(large, ["mask", "key"], "left_anti"))
        # The masks follow from the number of bits alone: 400 rows, then 8,000 for three bits.
        finer = [(_signed(m), _signed(f)) for m in masks for f in finer_masks(m, max_bits)]
        masks = sorted({f % 2**64 for _, f in finer})
        choices = F.broadcast(spark.createDataFrame(sorted(set(finer)), "mask long, finer long"))
        filed = filed.join(large, ["mask", "key"], "left_semi").join(choices, "mask").select(F.col("finer").alias("mask"), "fingerprint").distinct()


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """For each 64 fingerprints, 64 words: word b holds bit b of all of them."""
    bits = np.unpackbits(prints.reshape(-1, 64).view(np.uint8), axis=1, bitorder="little").reshape(-1, 64, 64)
    return np.ascontiguousarray(np.packbits(bits.transpose(0, 2, 1), axis=2, bitorder="little")).view(np.uint64)[:, :, 0]


def near(queries: np.ndarray, planes: np.ndarray, max_bits: int) -> np.ndarray:
    """For each query the word whose bit j tells whether fingerprint j of its planes is within ``max_bits`` bits."""
    result, left = np.zeros_like(queries), np.arange(len(queries))
    # Counters start so far below overflow that max_bits + 1 differences reach it.
    width = max_bits.bit_length()
    start = 2**width - 1 - max_bits
    counters = [np.full_like(queries, ALL if start >> i & 1 else 0) for i in range(width)]
    beyond = np.zeros_like(queries)
    for bit in range(64):
        carry = planes[:, bit] ^ (np.uint64(0) - (queries >> np.uint64(bit) & ONE))
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        beyond |= carry
        if bit % 8 == 7:
            going = beyond != ALL
            queries, planes, left, beyond = queries[going], planes[going], left[going], beyond[going]
            counters = [c[going] for c in counters]
    result[left] = ~beyond
    return result


def links(prints: np.ndarray, group: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked pairs inside groups of consecutive fingerprints."""
    count = len(prints)
    if not count:
        return np.arange(0), np.arange(0)
    planes = bit_planes(np.concatenate([prints, np.zeros(-count % 64, np.uint64)]))
    last = np.searchsorted(group, group, side="right") - 1
    rows, found = np.arange(count), []
    ahead = 0
    while len(rows := rows[rows // 64 + ahead <= last[rows] // 64]):
        word = rows // 64 + ahead
        hits = near(prints[rows], planes[word], max_bits)
        some = hits != 0
        at, lane = np.nonzero(np.unpackbits(hits[some].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        a, b = rows[some][at], word[some][at] * 64 + lane
        inside = (a < b) & (b <= last[a])
        found.append((a[inside], b[inside]))
        ahead += 1
    return tuple(np.concatenate(x) for x in zip(*found))


def lowest_linked(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each position the lowest position it is connected to."""
    label = np.arange(count)
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
        if np.array_equal(label, before):
            return label


def linked_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``max_bits`` bits of each other.

    Pairs that other links already connect inside their bucket are left out,
    so a dense group gives few rows.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((3, 0), np.int64)

        def compared(rows: np.ndarray) -> pa.RecordBatch:
            new = np.concatenate([[True], (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)]) if rows.size else np.empty(0, bool)
            group = np.cumsum(new)
            shared = np.bincount(group)[group] > 1 if len(group) else new
            own, group = np.ascontiguousarray(rows[2, shared]).view(np.uint64), group[shared]
            label = lowest_linked(len(own), *links(own, group, max_bits))
            tied = label != np.arange(len(own))
            return pa.RecordBatch.from_arrays(
                [pa.array(own[tied].view(np.int64)), pa.array(own[label[tied]].view(np.int64))], ["a", "b"]
            )

        for batch in batches:
            rows = np.concatenate([rest, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])], axis=1)
            if not rows.size:
                continue
            # The last bucket may go on in the next batch.
            open_from = np.flatnonzero((rows[:2] != rows[:2, -1:]).any(axis=0))
            cut = open_from[-1] + 1 if len(open_from) else 0
            rest = rows[:, cut:]
            yield compared(rows[:, :cut])
        yield compared(rest)

    filed = buckets(prints, max_bits)
    return filed.repartition("mask", "key").sortWithinPartitions("mask", "key").mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Fingerprint and group of every row.

    Returns ``doc_id, text_hash, fingerprint, component_id, kept``, one row per
    input row.  ``component_id`` is the smallest id of the group, NULL only
    where all ids are.  ``kept`` marks the row that stands for its group; rows
    that repeat its id and text are marked too.  NULL and blank texts have
    fingerprint 0 and form a group like others.
    """
    narrow = df.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    rows = stored(with_fingerprint(narrow, "text", shingle_words), "simhash-prints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("low")), "simhash-distinct")
    groups = connected_components(prints, linked_prints(prints.select("fingerprint"), max_bits), "fingerprint")
    members = stored(prints.join(groups, "fingerprint"), "simhash-groups")
    lowest = members.groupBy("component").agg(F.min("low").alias("component_id"))
    # Copies of the lowest id may have different texts; the one with the lowest hash stands for the group.
    answers = members.join(lowest, "component").select("fingerprint", "component", "component_id")
    placed = stored(rows.join(answers, "fingerprint"), "simhash-rows")
    first = (
        placed.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy("component").agg(F.min("text_hash").alias("first_text"))
    )
    return placed.join(first, "component").select(
        "doc_id", "text_hash", "fingerprint", "component_id",
        (F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_hash") == F.col("first_text"))).alias("kept"),
    )


def without_near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of every group of near-duplicates: the one with the smallest id.

    NULL, empty and blank texts are one group.
    """
    found = near_duplicates(df, id_col, text_col).where("kept")
    keys = found.select(F.concat_ws(":", "text_hash", "doc_id").alias("row_key")).distinct()
    # Rows that repeat id and text share a key, so the join has them together already.
    rows = set_aside(df, row_key=row_key(id_col, text_col))
    return rows.join(keys, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")


def hex_digits(value: Column) -> Column:
    """A long as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most three differing bits."""
    found = near_duplicates(read_table(spark, root, "documents", ["doc_id", "text"]))
    return found.select("doc_id", hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")
