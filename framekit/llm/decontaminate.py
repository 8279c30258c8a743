"""Benchmark decontamination by rare n-gram seeds and Smith-Waterman alignment.

Training texts are read in overlapping passages.  A passage that shares rare
word n-grams with a test item is aligned with it word by word, so that edited
or partly rewritten copies are scored too.  What is rare is decided from the
passages of the whole corpus, against the item's own typical n-gram: an item
that leaked into very many documents still keeps its seeds.  Passages that hold
only common n-grams of an item are aligned with it when they hold two of them,
as every copy does in which only words were changed or left out.

The n-grams of the test items reach the tasks as a bit map of fixed size, so
neither a large benchmark nor a large corpus has to fit anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framekit.llm.keys import set_aside
from framekit.sources.tables import read_table, stored

SEED_WORDS = 3

#: Long test items are searched in pieces of so many words, the last one overlapping; a passage holds two.
PIECE_WORDS = 64
PASSAGE_WORDS = 2 * PIECE_WORDS

#: Share of an item's words that the alignment must score: one for a match, minus one for a change or gap.
MIN_SCORE = 0.5

#: Words that the alignment must score besides, as a shorter phrase may be anyone's; a shorter item must occur whole.
MIN_WORDS = 8

#: Seeds that more passages share than this many times the item's median are not rare.
COMMON_TIMES, COMMON_MORE = 8, 8

#: Common seeds that more pieces share than this are looked up in pairs, so that a phrase of many items does not join them all.
SHARED_PIECES = 8

#: The bit map of seeds has 2^26 bits, 8 MB, in blocks of 2^15.
MAP_BITS, BLOCK_BITS = 26, 15

ALIGNED_AT_ONCE = 2048

SEPARATORS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))

HIT_SCHEMA = "doc_id long, text_hash long, passage string, seeds array<long>"


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "replace").translate(SEPARATORS).split()


def seed_hashes(words: list[bytes]) -> np.ndarray:
    count = max(0, len(words) - SEED_WORDS + 1)
    return np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i : i + SEED_WORDS])) for i in range(count)), np.uint64, count).view(np.int64)


def item_pieces(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``piece, item_id, words, seeds``: test items in pieces; those shorter than a seed have none."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = words_of(text)
                last = max(0, len(words) - PIECE_WORDS)
                for start in [*range(0, last, PIECE_WORDS), last]:
                    piece = words[start : start + PIECE_WORDS]
                    seeds = np.unique(seed_hashes(piece)).tolist()
                    if seeds:
                        rows.append({"item_id": item, "words": b" ".join(piece).decode("utf-8", "replace"), "seeds": seeds})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("item_id", pa.int64()), ("words", pa.string()), ("seeds", pa.list_(pa.int64()))]))

    pieces = items.select(F.col(id_col).cast("long"), text_col).mapInArrow(cut, "item_id long, words string, seeds array<long>")
    return stored(pieces.select(F.monotonically_increasing_id().alias("piece"), "*"), "test-items")


def seed_map(seeds: DataFrame) -> np.ndarray:
    """Bit map of the column ``seed``."""
    place = F.col("seed").bitwiseAND(F.lit((1 << MAP_BITS) - 1))
    blocks = (
        seeds.select(F.shiftright(place, BLOCK_BITS).alias("block"), place.bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)).alias("bit"))
        .groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")).collect()
    )
    bits = np.zeros((1 << MAP_BITS - BLOCK_BITS, 1 << BLOCK_BITS - 3), np.uint8)
    for r in blocks:
        bits[r["block"]] = np.frombuffer(r["bits"], np.uint8)
    return bits.ravel()


def seeded_passages(df: DataFrame, id_col: str, text_col: str, bits: np.ndarray) -> DataFrame:
    """Passages of all texts that hold seeds, with these seeds."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text_hash, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = words_of(text)
                hashes = seed_hashes(words)
                place = hashes & ((1 << MAP_BITS) - 1)
                at = np.flatnonzero(bits[place >> 3] >> (place & 7).astype(np.uint8) & 1)
                for passage in np.unique([at // PIECE_WORDS, np.maximum(0, at // PIECE_WORDS - 1)]).tolist():
                    start = passage * PIECE_WORDS
                    inside = at[(at >= start) & (at + SEED_WORDS <= start + PASSAGE_WORDS)]
                    if len(inside):
                        text = b" ".join(words[start : start + PASSAGE_WORDS]).decode("utf-8", "replace")
                        rows.append((doc, text_hash, text, np.unique(hashes[inside]).tolist()))
            columns = list(zip(*rows)) or [[]] * 4
            types = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "text_hash", "passage", "seeds"])

    texts = df.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    found = texts.mapInArrow(search, HIT_SCHEMA)
    return stored(found.select(F.monotonically_increasing_id().alias("place"), "*"), "seeded-passages")


def seed_pairs(seeds: DataFrame, key: str) -> DataFrame:
    """All pairs of seeds that stand under the same key."""
    own = seeds.groupBy(key).agg(F.collect_set("seed").alias("own")).where(F.size("own") > 1)
    first = own.select(key, "own", F.explode("own").alias("first"))
    return first.select(key, "first", F.explode(F.filter("own", lambda seed: seed > F.col("first"))).alias("second"))


def candidate_pairs(pieces: DataFrame, passages: DataFrame) -> DataFrame:
    """``place, piece, certain``: passages to align with a piece; the uncertain ones only if they share two seeds."""
    seeds = pieces.select("piece", F.explode("seeds").alias("seed"))
    hits = passages.select("place", F.explode("seeds").alias("seed"))
    spread = seeds.join(hits.groupBy("seed").agg(F.count("*").alias("passages")), "seed").join(
        seeds.groupBy("seed").agg(F.count("*").alias("pieces")), "seed"
    )
    typical = spread.groupBy("piece").agg(F.median("passages").alias("typical"))
    rare = F.col("passages") <= COMMON_TIMES * F.col("typical") + COMMON_MORE
    ranked = stored(spread.join(typical, "piece").select("piece", "seed", "pieces", rare.alias("certain")), "item-seeds")
    single = F.col("certain") | (F.col("pieces") <= SHARED_PIECES)
    direct = hits.join(ranked.where(single).select("piece", "seed", "certain"), "seed").select("place", "piece", "certain")
    shared = ranked.where(~single).select("piece", "seed")
    paired = seed_pairs(hits.join(shared.select("seed").distinct(), "seed"), "place").join(seed_pairs(shared, "piece"), ["first", "second"])
    found = direct.unionByName(paired.select("place", "piece", F.lit(True).alias("certain")))
    return found.groupBy("place", "piece").agg(F.max("certain").alias("certain"))


def alignment_scores(pieces: list[str], passages: list[str]) -> np.ndarray:
    """Smith-Waterman score of each piece in its passage, as a share of the piece's words."""
    ids: dict[str, int] = {}

    def coded(texts: list[str], filler: int) -> np.ndarray:
        rows = [[ids.setdefault(word, len(ids)) for word in text.split(" ")] for text in texts]
        table = np.full((len(rows), max(map(len, rows))), filler, np.int32)
        for i, row in enumerate(rows):
            table[i, : len(row)] = row
        return table

    short, long = coded(pieces, -1), coded(passages, -2)
    steps = np.arange(long.shape[1] + 1, dtype=np.int16)
    scores = np.zeros((len(pieces), long.shape[1] + 1), np.int16)
    best = np.zeros(len(pieces), np.int16)
    for column in short.T:
        ahead = np.maximum(scores - 1, 0)
        np.maximum(ahead[:, 1:], scores[:, :-1] + np.where(long == column[:, None], 1, -1).astype(np.int16), out=ahead[:, 1:])
        # A gap in the piece costs one per passage word, whatever its length.
        scores = np.maximum.accumulate(ahead + steps, axis=1) - steps
        best = np.maximum(best, scores.max(axis=1))
    return best / (short >= 0).sum(axis=1)


def leaks(
    df: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_score: float = MIN_SCORE
) -> DataFrame:
    """Documents that hold a copy of a test item, however it was edited.

    Returns ``doc_id, text_hash, item_id, score``: one row per pair with a
    score of at least ``min_score`` and ``MIN_WORDS`` words, the best over all
    passages; 1 is a full copy.  ``text_hash`` (XXH64 of the text) tells apart rows that share an id.
    ``items`` has ``item_id`` and ``text``; items of fewer than three words are
    not searched.  NULL and empty texts hold nothing.
    """
    pieces = item_pieces(items)
    seeds = pieces.select("piece", F.explode("seeds").alias("seed"))
    passages = seeded_passages(df, id_col, text_col, seed_map(seeds))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ALIGNED_AT_ONCE):
                part = batch.slice(start, ALIGNED_AT_ONCE)
                pieces = part.column(3).to_pylist()
                scores, sizes = alignment_scores(pieces, part.column(4).to_pylist()), np.array([piece.count(" ") + 1 for piece in pieces])
                enough = np.rint(scores * sizes) >= np.minimum(MIN_WORDS, sizes)
                found = pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(scores)], ["doc_id", "text_hash", "item_id", "score"])
                yield found.filter(pa.array(enough))

    shared = F.size(F.array_intersect("seeds", "piece_seeds"))
    texts = (
        candidate_pairs(pieces, passages).join(passages, "place")
        .join(pieces.withColumnRenamed("seeds", "piece_seeds"), "piece").where(F.col("certain") | (shared > 1))
    )
    scored = texts.select("doc_id", "text_hash", "item_id", "words", "passage").mapInArrow(
        align, "doc_id long, text_hash long, item_id long, score double"
    )
    return scored.where(F.col("score") >= min_score).groupBy("doc_id", "text_hash", "item_id").agg(F.max("score").alias("score"))


def without_leaks(df: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``df`` that hold no copy of a test item; NULL and empty texts hold none."""
    found = leaks(df, items, id_col, text_col).select(F.col("doc_id").alias("leaked_id"), F.col("text_hash").alias("leaked_text")).distinct()
    rows = set_aside(df, own_id=F.col(id_col), own_text=F.xxhash64(text_col))
    return rows.join(found, F.expr("own_id <=> leaked_id AND own_text = leaked_text"), "left_anti").select("row.*")


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """All documents that hold benchmark items."""
    documents = read_table(spark, root, "documents", ["doc_id", "text"])
    return leaks(documents, read_table(spark, root, "benchmark", ["item_id", "text"])).drop("text_hash")
