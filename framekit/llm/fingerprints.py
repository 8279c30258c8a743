"""Document fingerprints by one-permutation MinHash.

Every run of five words is hashed once.  The first bits of the hash choose one
of 512 bins, which keeps its smallest hash.  A bin that stays empty borrows
from another one, and asks the others in an order of its own that is the same
for all documents, so that borrowed bins agree as often as others do.  Two
low-order bits of each bin are kept.  A quarter of these agree by chance, which
``likeness`` takes off.

A fingerprint has 128 bytes, whatever the document's length, and estimates the
share of common runs with a standard error of about 0.03.  Documents with fewer
than some hundred words have less to compare and vary more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHINGLE_WORDS = 5
BINS, BIN_BITS = 512, 9
KEPT_BITS = 2
LONGS = BINS * KEPT_BITS // 64

#: Documents whose bins are filled together.
TOGETHER = 256

EMPTY = np.uint64(2**64 - 1)


class WordHashes(dict):
    """XXH64 of words, kept for the next time; forgotten when there are too many."""

    MOST = 1_000_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.MOST:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def shingle_hashes(text: str | None, hashes: WordHashes) -> np.ndarray:
    """One hash for every run of five words; fewer words are one run, and no words none."""
    words = (text or "").encode("utf-8", "replace").split()
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    runs = max(min(1, len(each)), len(each) - SHINGLE_WORDS + 1)
    mixed = np.zeros(runs, np.uint64)
    for i in range(min(SHINGLE_WORDS, len(each))):
        mixed = (mixed ^ each[i : i + runs]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed * np.uint64(0xD6E8FEB86659FD93)


def probes() -> np.ndarray:
    """For every bin, the order in which it asks all bins for a value."""
    return np.argsort(np.random.default_rng(11).random((BINS, BINS)), axis=1).astype(np.int16)


def binned(shingles: list[np.ndarray], order: np.ndarray) -> np.ndarray:
    """Smallest hash of every bin, one row per document; a document without shingles has zeros."""
    bins = np.full((len(shingles), BINS), EMPTY)
    for row, hashes in zip(bins, shingles):
        np.minimum.at(row, (hashes >> np.uint64(64 - BIN_BITS)).astype(np.int64), hashes << np.uint64(BIN_BITS) >> np.uint64(BIN_BITS))
    filled = bins != EMPTY
    bins[~filled.any(axis=1)] = 0
    rows, empty = np.nonzero(~filled & filled.any(axis=1)[:, None])
    for asked in order.T:
        if not len(rows):
            break
        lender = asked[empty]
        lends = filled[rows, lender]
        bins[rows[lends], empty[lends]] = bins[rows[lends], lender[lends]]
        rows, empty = rows[~lends], empty[~lends]
    return bins


def packed(bins: np.ndarray) -> np.ndarray:
    """The low-order bits of every bin side by side in 64-bit numbers.

    They are taken after a last hash with the bin's number: bins that borrowed
    the same value would otherwise all agree by chance, or none.
    """
    mixed = (bins ^ (np.arange(1, BINS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    mixed[~bins.any(axis=1)] = 0
    kept = (mixed & np.uint64(2**KEPT_BITS - 1)).reshape(len(bins), LONGS, -1)
    return np.bitwise_or.reduce(kept << (np.arange(kept.shape[2], dtype=np.uint64) * np.uint64(KEPT_BITS)), axis=2).view(np.int64)


def with_fingerprint(df: DataFrame, text_col: str = "text", out: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of a text as an array of 16 long; a NULL text counts as empty and has zeros.

    All other columns and rows stay as they are; a column named ``out`` is replaced.
    """
    df = df.drop(out)
    names = df.columns
    place = names.index(text_col)

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, order = WordHashes(), probes()
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(at, TOGETHER)
                values = packed(binned([shingle_hashes(text.as_py(), hashes) for text in part.column(place)], order))
                longs = pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, LONGS, dtype=np.int32)), pa.array(values.ravel()))
                yield pa.RecordBatch.from_arrays([*part.columns, longs], [*names, out])

    return df.mapInArrow(fingerprint, T.StructType([*df.schema, T.StructField(out, T.ArrayType(T.LongType()))]))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common runs of words, 0 to 1, without the bins that agree by chance."""
    pair_bits = F.lit(0x5555555555555555)

    def differing(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        return F.bit_count(bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(pair_bits))

    agree = 1 - F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda total, bins: total + bins) / F.lit(float(BINS))
    chance = 1 / 2**KEPT_BITS
    return F.greatest(F.lit(0.0), (agree - chance) / (1 - chance))


def as_text(fingerprint: Column) -> Column:
    """The fingerprint in 256 hexadecimal digits."""
    return F.array_join(F.transform(fingerprint, lambda part: F.lower(F.lpad(F.hex(part), 16, "0"))), "")
