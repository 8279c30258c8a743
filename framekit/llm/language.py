"""Language identification by cross-parsing entropy.

A suffix automaton per language holds every substring of a sample of labelled
text.  A text is parsed greedily into the longest phrases that each sample
contains: the language whose sample explains it in the fewest phrases, weighed
by the bits that name a place in that sample, wins (Ziv and Merhav's measure of
relative entropy).

All automata are small tables, so tasks parse many texts in step with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from framekit.sources.tables import read_table

#: Training sample per language: excerpts of the texts with the lowest hashes.
EXCERPTS = 64
EXCERPT_CHARS = 400

#: Bytes that are parsed in one piece, and bytes that are parsed in step.
PIECE = 512
BATCH_BYTES = 4 << 20

UNDETERMINED = "und"

#: ASCII bytes that are no letters: white space separates words, the rest is left out.
SPACES = b"\t\n\v\f\r "
LEFT_OUT = bytes(b for b in range(128) if not chr(b).isalpha() and b not in SPACES)

END = 0  # symbol that fills up the last piece of a text


class Languages(NamedTuple):
    """Automata of all languages in one table; a state is its offset in the table."""

    names: list[str]
    symbols: bytes
    #: Per state and symbol: four times the next state plus the phrases that end.
    steps: np.ndarray
    roots: np.ndarray
    phrase_bits: np.ndarray


def _letters(text: str) -> bytes:
    return text.lower().encode("utf-8", "replace").translate(None, LEFT_OUT)


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``; state 0 is its start."""
    edges: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text:
        new = len(edges)
        edges.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and symbol not in edges[at]:
            edges[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = edges[at][symbol]
            if length[target] > length[at] + 1:
                copy = len(edges)
                edges.append(dict(edges[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                while at >= 0 and edges[at].get(symbol) == target:
                    edges[at][symbol] = copy
                    at = link[at]
                link[target] = copy
                target = copy
            link[new] = target
        last = new
    return edges


def fitted(samples: dict[str, str]) -> Languages:
    """Automata of one sample text per language."""
    texts = {name: _letters(text) for name, text in sorted(samples.items())}
    seen = sorted(set(b"".join(texts.values())))
    width = len(seen) + 2
    # Symbol 0 ends a text, symbol 1 stands for all bytes that no sample has.
    symbols = bytes(seen.index(b) + 2 if b in seen else 1 for b in range(256))
    tables, roots, offset = [], [], 0
    for text in texts.values():
        edges = suffix_automaton(text.translate(symbols))
        start = np.full(width, offset * 4 + 1, np.int32)
        for symbol, target in edges[0].items():
            start[symbol] = (offset + target * width) * 4
        start[END] = offset * 4
        # Without a way on, a phrase ends and the symbol starts the next one.
        table = np.tile(start + 1, (len(edges), 1))
        table[0] = start
        table[:, END] = offset * 4
        for state, ways in enumerate(edges):
            for symbol, target in ways.items():
                table[state, symbol] = (offset + target * width) * 4
        tables.append(table.ravel())
        roots.append(offset)
        offset += table.size
    bits = np.log2([max(2, len(text)) for text in texts.values()])
    return Languages(list(texts), symbols, np.concatenate([*tables, np.empty(0, np.int32)]), np.array(roots, np.int32), bits)


def phrases(texts: list[str], model: Languages) -> np.ndarray:
    """Phrases into which each language's sample parses each text."""
    coded = [_letters(text).translate(model.symbols) for text in texts]
    pieces = [max(1, -(-len(text) // PIECE)) for text in coded]
    filled = b"".join(text.ljust(n * PIECE, b"\0") for text, n in zip(coded, pieces))
    columns = np.ascontiguousarray(np.frombuffer(filled, np.uint8).reshape(-1, PIECE).T)
    state = np.repeat(model.roots[:, None], columns.shape[1], axis=1)
    ended = np.ones_like(state)
    for symbols in columns:
        step = model.steps.take(state + symbols)
        ended += step & 3
        state = step >> 2
    return np.add.reduceat(ended, np.cumsum([0, *pieces[:-1]]), axis=1).T


def predicted(texts: list[str | None], model: Languages) -> tuple[list[str], list[float]]:
    """Language and score of every text."""
    names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
    known = [i for i, text in enumerate(texts) if text and any(map(str.isalpha, text))] if model.names else []
    while known:
        part, size = [], 0
        while known and (not part or size + len(texts[known[-1]]) <= BATCH_BYTES):
            part.append(known.pop())
            size += len(texts[part[-1]])
        cost = phrases([texts[i] for i in part], model) * model.phrase_bits
        best = cost.argmin(axis=1)
        ordered = np.sort(cost, axis=1)
        margin = 1 - ordered[:, 0] / ordered[:, 1] if cost.shape[1] > 1 else np.ones(len(part))
        for i, language, score in zip(part, best, margin):
            names[i], scores[i] = model.names[language], float(score)
    return names, scores


def learned(df: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> Languages:
    """Automata of the languages that ``df`` is labelled with.

    The sample of a language is ``EXCERPTS`` excerpts of at most
    ``EXCERPT_CHARS`` characters, from anywhere in the texts whose ids have the
    lowest hashes among an equal share of all ids.  Rows without text, label or id teach nothing.
    """
    text, hashed = F.col(text_col), F.xxhash64(id_col)
    rows = df.where(f"{text_col} IS NOT NULL AND {lang_col} IS NOT NULL AND {id_col} IS NOT NULL").select(
        F.col(lang_col).alias("lang"), F.pmod(hashed, F.lit(EXCERPTS)).alias("place"), hashed.alias("hash"), text.alias("text")
    )
    lowest = [r[0] for r in rows.groupBy("lang", "place").agg(F.min("hash")).select("min(hash)").collect()]
    start = F.pmod("hash", F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(0)) + 1) + 1
    excerpt = F.substring("text", start.cast("int"), F.lit(EXCERPT_CHARS)).alias("text")
    # Rows that repeat an id and label give one excerpt.
    found = rows.where(F.col("hash").isin(lowest)).select("lang", "hash", excerpt).groupBy("lang", "hash").agg(F.max("text").alias("text"))
    excerpts: dict[str, list[str]] = {}
    for r in sorted(found.collect()):
        excerpts.setdefault(r["lang"], []).append(r["text"])
    return fitted({lang: " ".join(texts) for lang, texts in excerpts.items()})


def with_language(df: DataFrame, model: Languages, text_col: str = "text") -> DataFrame:
    """``df`` with columns ``lang_pred`` and ``score``, replacing any of these names.

    ``lang_pred`` is ``und`` where the text is NULL or has no letter; its score
    is 0.  Otherwise the score is the share of bits that the best language
    saves against the second best.  Whole texts are parsed, in pieces of
    ``PIECE`` bytes, and only the text is looked at.
    """
    kept = df.select(*[c for c in df.columns if c.lower() not in ("lang_pred", "score")])
    place = kept.columns.index(text_col)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = predicted(batch.column(place).to_pylist(), model)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*batch.schema.names, "lang_pred", "score"],
            )

    schema = StructType([*kept.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return kept.mapInArrow(predict, schema)


def fold(id_col: str = "doc_id", folds: int = 4):
    """Fold of a row by its id; rows without an id are in fold 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds, F.lit(0))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three of four folds."""
    documents = read_table(spark, root, "documents", ["doc_id", "text", "lang"])
    model = learned(documents.where(fold() != 2))
    texts = documents.select("doc_id", (fold() == 2).alias("held_out"), "text")
    return with_language(texts, model).drop("text")
