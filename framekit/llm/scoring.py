"""Language-model scores by online logistic context mixing.

A text is a sequence of binary decisions: the bits of a Huffman code of its
bytes.  Hashed contexts of several lengths each predict every bit from how
often it was 0 or 1 after them in the training texts.  The predictions are
combined in the logistic domain by weights that a gate (the place in the word)
selects, and the weights are refined after every stretch of the text, from what
has been read so far only.

The byte contexts have a fixed size, so that every task can hold them.  What
grows with the corpus is a table of all its words, which also gives a plain word
model with add-one smoothing.  A text's score mixes both word by word: a word is
either spelled bit by bit or named by the table, and how far each is trusted
follows from the words read before.  Frequent words are known to every task, all
others are looked up by a join.  Both models read the same events: words in
lower case (A-Z), parted by one space, and the end of the text.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from math import log, log1p, log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framekit.sources.tables import read_table, stored

#: Hashed rows per context length, 256 byte counts in each.
ROW_BITS = 15
CONTEXTS = 3
GATES = 4

#: Stands before every text, so that its first bytes have contexts too.
LEAD = b" " * 6
#: Closes every text; no UTF-8 text holds this byte.
END = b"\xff"
#: Token that stands for the end in the word model; no word is empty.
END_TOKEN = ""

#: Bytes before the first refinement of the weights, each later one comes after twice as many; texts read in step.
STRETCH = 256
TEXTS_AT_ONCE = 64

#: Distinct words a task counts before it passes them on.
WORDS_HELD = 300_000
#: Most frequent words that every task knows; the others are looked up by a join.
COMMON_WORDS = 1 << 17
COMMON_WORD_BYTES = 32

#: Logits are kept as bytes in steps of this size.
STEP = 1 / 12

#: Holds back the refinement of weights while little has been read.
DAMPING = 20

#: Words that each model is trusted for before a text begins.
TRUST = 2.0
#: Times that this trust is judged.
JUDGED = 2


class Code(NamedTuple):
    """Huffman code of all bytes: lengths, and by depth the node each byte passes and its turn there (-1 or 1)."""

    lengths: np.ndarray
    nodes: np.ndarray
    signs: np.ndarray


class Model(NamedTuple):
    """A code, and per context, row and node the logit of a turn to 1 in steps of ``STEP``."""

    code: Code
    logits: np.ndarray


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def coded(text_words: list[bytes]) -> bytes:
    """A text as the models read it."""
    return LEAD + b" ".join(text_words) + END


def with_contexts(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes but the first six of each part, with what predicts them.

    Returns the bytes, the number of each byte's part, its row for each of
    ``CONTEXTS`` contexts (three bytes, five bytes, the word so far), and its
    gate: how many bytes ago the word began.
    """
    data, lengths = np.frombuffer(b"".join(parts), np.uint8), np.array([len(p) for p in parts])
    part = np.repeat(np.arange(len(parts)), lengths)
    at = np.flatnonzero(np.arange(len(data)) - (np.cumsum(lengths) - lengths)[part] >= len(LEAD))
    back = [data[at - distance].astype(np.uint32) for distance in range(1, len(LEAD) + 1)]
    three = back[0] * np.uint32(0x9E3779B1) + back[1] * np.uint32(0x85EBCA6B) + back[2] * np.uint32(0xC2B2AE35)
    five = (three ^ three >> np.uint32(15)) * np.uint32(0x165667B1) + back[3] * np.uint32(0xD3A2646D) + back[4] * np.uint32(0xFD7046C5)
    word, inside, gate = np.zeros(len(at), np.uint32), np.ones(len(at), bool), np.zeros(len(at), np.uint8)
    for distance, byte in enumerate(back):
        inside &= byte != 32
        word = (word + byte * inside) * np.uint32(0x27D4EB2F)
        if distance < GATES - 1:
            gate += inside
    rows = np.stack([three ^ three >> np.uint32(15), five ^ five >> np.uint32(15), word ^ word >> np.uint32(15)])
    return data[at], part[at], (rows * np.uint32(0x9E3779B1) >> np.uint32(32 - ROW_BITS)).astype(np.int64), gate


def huffman(counts: np.ndarray) -> Code:
    heap = [(int(n) + 1, byte, [byte]) for byte, n in enumerate(counts)]
    heapq.heapify(heap)
    paths: list[list[tuple[int, int]]] = [[] for _ in range(256)]
    for node in range(255):
        low, high = heapq.heappop(heap), heapq.heappop(heap)
        for bit, part in ((0, low), (1, high)):
            for byte in part[2]:
                paths[byte].append((node, bit))
        heapq.heappush(heap, (low[0] + high[0], 256 + node, low[2] + high[2]))
    lengths = np.array([len(p) for p in paths])
    nodes, signs = np.zeros((max(lengths), 256), np.int32), np.zeros((max(lengths), 256), np.float32)
    for byte, path in enumerate(paths):
        for depth, (node, bit) in enumerate(path[::-1]):
            nodes[depth, byte], signs[depth, byte] = node, 2 * bit - 1
    return Code(lengths, nodes, signs)


def counted(texts: DataFrame) -> DataFrame:
    """``token, cell, n``: words and bytes after contexts in the column ``text``, summed over all rows.

    A row names either a word or a cell: context length, row and byte.
    """

    def batch_of(tokens: Counter, cells: np.ndarray) -> pa.RecordBatch:
        used = np.flatnonzero(cells)
        words = [token.decode() for token in tokens]
        return pa.RecordBatch.from_arrays([
            pa.array(words + [None] * len(used), pa.string()),
            pa.concat_arrays([pa.nulls(len(words), pa.int64()), pa.array(used, pa.int64())]),
            pa.array(np.concatenate([np.fromiter(tokens.values(), np.int64, len(words)), cells[used]]), pa.int64()),
        ], ["token", "cell", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, size = Counter(), 1 << ROW_BITS + 8
        cells, nothing = np.zeros(CONTEXTS * size, np.uint32), np.zeros(0, np.uint32)
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for at in range(0, len(texts), 1024):
                own = [words_of(text) for text in texts[at : at + 1024]]
                for words in own:
                    tokens.update(words)
                tokens[END_TOKEN.encode()] += len(own)
                data, _, rows, _ = with_contexts([coded(words) for words in own])
                for k in range(CONTEXTS):
                    cells[k * size : (k + 1) * size] += np.bincount(rows[k] << 8 | data, minlength=size).astype(np.uint32)
                if len(tokens) > WORDS_HELD:
                    yield batch_of(tokens, nothing)
                    tokens = Counter()
        yield batch_of(tokens, cells)

    found = texts.select("text").mapInArrow(count, "token string, cell long, n long")
    return stored(found.groupBy("token", "cell").agg(F.sum("n").alias("n")), "language-counts")


def fitted(counts: DataFrame) -> Model:
    """The model of the counted texts; its size does not depend on theirs."""
    cells = counts.where("cell IS NOT NULL")
    by_byte = cells.where(F.col("cell") < 1 << ROW_BITS + 8).groupBy(F.col("cell").bitwiseAND(F.lit(255)).alias("byte")).agg(F.sum("n").alias("n"))
    frequency = np.zeros(256)
    for r in by_byte.collect():
        frequency[r["byte"]] = r["n"]
    code = huffman(frequency)
    ways = np.zeros((2, 256, 256), np.float32)
    depth, byte = np.nonzero(code.signs)
    ways[(code.signs[depth, byte] > 0).astype(int), byte, code.nodes[depth, byte]] = 1

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                seen = np.zeros((part.num_rows, 256), np.float32)
                lists = part.column(1)
                row = np.repeat(np.arange(part.num_rows), np.diff(lists.offsets.to_numpy()))
                pairs = lists.flatten()
                seen[row, pairs.field(0).to_numpy()] = pairs.field(1).to_numpy()
                logit = np.log((seen @ ways[1] + 0.4) / (seen @ ways[0] + 0.4))
                packed = np.clip(np.rint(logit / STEP), -127, 127).astype(np.int8)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([r.tobytes() for r in packed], pa.binary())], ["row", "logits"])

    rows = cells.groupBy(F.shiftright("cell", 8).alias("row")).agg(
        F.collect_list(F.struct(F.col("cell").bitwiseAND(F.lit(255)).alias("byte"), "n")).alias("bytes")
    )
    logits = np.zeros((CONTEXTS << ROW_BITS, 256), np.int8)
    for r in rows.mapInArrow(predict, "row long, logits binary").toLocalIterator():
        logits[r["row"]] = np.frombuffer(r["logits"], np.int8)
    return Model(code, logits.ravel())


def byte_costs(texts: list[bytes], model: Model) -> np.ndarray:
    """What every byte of the texts costs, in natural logarithms; texts have the form of ``coded``, and their leads cost nothing."""
    code = model.code
    sizes = np.array([len(t) - len(LEAD) for t in texts])
    costs, order = np.zeros(sizes.sum(), np.float32), np.argsort(-sizes, kind="stable")
    places, texts, sizes = (np.cumsum(sizes) - sizes)[order], [texts[i] for i in order], sizes[order]
    weights = np.full((len(texts) * GATES, CONTEXTS), 0.4, np.float32)
    start, stretch = 0, STRETCH
    while live := int(np.searchsorted(-sizes, -start)):
        data, lane, rows, gate = with_contexts([text[start : start + len(LEAD) + stretch] for text in texts[:live]])
        read = np.minimum(sizes[:live] - start, stretch)
        place = np.arange(len(data)) + (places[:live] + start - np.cumsum(read) + read)[lane]
        start, stretch = start + stretch, 2 * stretch
        # Bytes by falling code length: those that still have a bit at any depth are the first ones.
        by_length = np.argsort((255 - code.lengths).astype(np.uint8)[data], kind="stable")
        data, lane, gate = data[by_length], lane[by_length], gate[by_length]
        own = lane * GATES + gate
        rows = [(rows[k][by_length] + (k << ROW_BITS)).astype(np.int32) << 8 for k in range(CONTEXTS)]
        mix = [weights[own, k] * np.float32(-STEP) for k in range(CONTEXTS)]
        cost, up, down = np.zeros(len(data), np.float32), np.zeros((CONTEXTS, len(data)), np.float32), np.zeros((CONTEXTS, len(data)), np.float32)
        ends = np.searchsorted(-code.lengths[data], -np.arange(len(code.nodes)))
        for depth, end in enumerate(ends):
            if not end:
                break
            node, sign = code.nodes[depth].take(data[:end]), code.signs[depth].take(data[:end])
            inputs = [model.logits.take(rows[k][:end] + node).astype(np.float32) for k in range(CONTEXTS)]
            against = inputs[0] * mix[0][:end]
            for x, w in zip(inputs[1:], mix[1:]):
                against += x * w[:end]
            against *= sign
            np.exp(np.minimum(against, 40, out=against), out=against)
            whole = against + 1
            cost[:end] += np.log(whole)
            missed = np.divide(against, whole, out=against)
            slope = missed * sign
            bend = np.subtract(1, missed, out=whole)
            bend *= missed
            for k, x in enumerate(inputs):
                up[k, :end] += slope * x
                x *= x
                x *= bend
                down[k, :end] += x
        costs[place[by_length]] = cost
        # One damped Newton step per weight on what the stretch has shown.
        for k in range(CONTEXTS):
            moved = STEP * np.bincount(own, up[k], live * GATES)
            weights[: live * GATES, k] += moved / (CONTEXTS * STEP**2 * np.bincount(own, down[k], live * GATES) + DAMPING)
    return costs


def text_bits(texts: list[bytes], model: Model) -> np.ndarray:
    """Total bits of every text by the byte contexts alone."""
    sizes = np.array([len(t) - len(LEAD) for t in texts])
    return np.add.reduceat(byte_costs(texts, model), np.cumsum(sizes) - sizes, dtype=np.float64) / log(2)


class Words(NamedTuple):
    """Word table as tasks know it: log(n + 1) of frequent words and of the end, and the log of what it is divided by."""

    common: dict[bytes, float]
    end: float | None
    whole: float


class Mixed(NamedTuple):
    """Per text: log probability, bytes, what words outside the common ones can add, known tokens and their summed log(n + 1)."""

    scores: np.ndarray
    sizes: np.ndarray
    later: list[dict[str, list[float]]]
    known: np.ndarray
    logs: np.ndarray


def mixed(texts: list[list[bytes]], model: Model, table: Words) -> Mixed:
    """Scores of texts that are given as their words.

    Each word is taken with the space or end after it, an empty text as its end.
    For a word that is looked up later, the text's result counts its spelling
    only; ``later`` holds, per text and word, the log odds of each occurrence being named by the table, short of the word's own log(n + 1).
    """
    data = [coded(words) for words in texts]
    joined = np.frombuffer(b"".join(text[len(LEAD) :] for text in data), np.uint8)
    closes = np.flatnonzero((joined == 32) | (joined == END[0]))
    spelled = -np.add.reduceat(byte_costs(data, model), np.concatenate([[0], closes[:-1] + 1]), dtype=np.float64)
    parts = [words or [END_TOKEN.encode()] for words in texts]
    tokens = [token for part in parts for token in part]
    named = np.fromiter(map(table.common.get, tokens, repeat(np.nan)), np.float64, len(tokens))
    sizes = np.array([len(part) for part in parts])
    first, text = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(parts)), sizes)
    # The table's probability of going on after the first word, or of ending after the last one.
    shift = np.full(len(tokens), -table.whole)
    filled = np.array([bool(words) for words in texts])
    if table.end is not None:
        named[first[~filled]] = table.end
        ends = table.end - table.whole
        goes_on = log1p(-np.exp(ends))
        shift[first[filled]] += goes_on
        shift[(first + sizes - 1)[filled]] += ends - goes_on
    odds, seen = named + shift - spelled, ~np.isnan(named)
    # How often spelling was the better guess among the words before, judged anew with the trust that this gives.
    places, trust = np.cumsum(seen) - seen, np.full(len(tokens), 0.5)
    for _ in range(JUDGED):
        told = np.where(seen, 1 / (1 + np.exp(np.clip(odds + np.log(1 / trust - 1), -500, 500))), 0)
        total = np.cumsum(told) - told
        trust = (TRUST + total - total[first][text]) / (2 * TRUST + places - places[first][text])
    lean = np.log(1 / trust - 1)
    rest = shift - spelled + lean
    score = np.log(trust) + spelled + np.logaddexp(0, np.where(seen, odds + lean, -np.inf))
    later: list[dict[str, list[float]]] = [{} for _ in texts]
    for i in np.flatnonzero(~seen).tolist():
        later[text[i]].setdefault(tokens[i].decode(), []).append(float(rest[i]))
    known, logs = np.bincount(text, seen, len(texts)).astype(np.int64), np.bincount(text, np.where(seen, named, 0), len(texts))
    if table.end is not None:
        known, logs = known + filled, logs + filled * table.end
    return Mixed(np.bincount(text, score, len(texts)), np.array([len(x) - len(LEAD) for x in data]), later, known, logs)


def scored(df: DataFrame, learns: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of every text: by the word model alone, and by both models mixed.

    The boolean column ``learns`` names the rows that the models learn from.
    Returns ``doc_id, learns, n_tokens, n_known, train_tokens, base_score,
    score, bits_per_byte``, one row per input row.  A NULL text is empty: its
    only token is the end.
    """
    rows = df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(learns).alias("learns"), F.col(text_col).alias("text"))
    counts = counted(rows.where("learns"))
    model = fitted(counts)
    tokens = counts.where("token IS NOT NULL").select("token", "n")
    all_tokens, distinct = tokens.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    short = tokens.where(F.octet_length("token") <= COMMON_WORD_BYTES)
    common = {r["token"].encode(): log(r["n"] + 1) for r in short.orderBy(F.desc("n"), "token").limit(COMMON_WORDS).collect()}
    # Every text ends, but where texts are few and long, many words are more frequent than the end.
    common.pop(END_TOKEN.encode(), None)
    ends = tokens.where(F.col("token") == END_TOKEN).first()
    table = Words(common, log(ends["n"] + 1) if ends else None, log(all_tokens + distinct + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                texts = [words_of(text) for text in part.column(2).to_pylist()]
                found = mixed(texts, model, table)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(1), pa.array([len(words) + 1 for words in texts], pa.int64()),
                    pa.array(found.known), pa.array(found.logs), pa.array(found.scores), pa.array(found.sizes, pa.int64()),
                    pa.array([[{"token": word, "odds": odds} for word, odds in own.items()] for own in found.later],
                             pa.list_(pa.struct([("token", pa.string()), ("odds", pa.list_(pa.float64()))]))),
                ], ["doc_id", "learns", "n_tokens", "known", "logs", "spelled", "size", "rare"])

    schema = (
        "doc_id long, learns boolean, n_tokens long, known long, logs double, spelled double, size long, "
        "rare array<struct<token string, odds array<double>>>"
    )
    read = stored(rows.mapInArrow(score, schema).select(F.monotonically_increasing_id().alias("place"), "*"), "language-scores")
    times, own_log = F.size("odds"), F.log(F.col("n") + 1)
    # log(1 + e^x), which is x itself where e^x would overflow.
    gained = F.aggregate("odds", F.lit(0.0), lambda total, x: total + F.when(x + own_log > 40, x + own_log).otherwise(F.log1p(F.exp(x + own_log))))
    looked_up = (
        read.select("place", F.inline("rare")).join(tokens, "token").groupBy("place")
        .agg(F.sum(times).alias("more_known"), F.sum(times * own_log).alias("more_logs"), F.sum(gained).alias("gained"))
    )
    total = F.col("spelled") + F.coalesce("gained", F.lit(0.0))
    return read.join(looked_up, "place", "left").select(
        "doc_id", "learns", "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(all_tokens).cast("long").alias("train_tokens"),
        ((F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * F.lit(table.whole)) / log(10)).alias("base_score"),
        (total / log(10)).alias("score"), (-total / log(2) / F.col("size")).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents, learned from six of seven folds of their ids."""
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7, F.lit(0))
    documents = read_table(spark, root, "documents", ["doc_id", "text"]).withColumn("learns", fold != 2)
    found = scored(documents, "learns")
    return found.select("doc_id", (~F.col("learns")).alias("held_out"), *found.columns[2:])
