"""Spelling variants: rare words that differ by one character from a much more frequent one.

Words are arranged in a trie by how often they hold one letter, then the next,
and so on, not by their order of letters.  One inserted, deleted or replaced
character changes such a count vector by at most one letter too many and one
too few.  A depth-first search walks all words down the trie together and lets
each follow a count that differs only while it has that surplus or deficit left
to spend.  What arrives at a leaf is verified character by character.

The top of the trie is spread over the cluster: a subtree is a word length and
the counts of the first few letters, as many as keep every subtree small enough
for one task, and each word visits the subtrees that it can reach.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framekit.sources.tables import stored

#: One level of the trie per letter, frequent ones first; all other characters share two more levels.
LETTERS = "enatiorhsuldcg"
LEVELS = len(LETTERS) + 2

#: Words in a subtree, at most, as long as more levels can divide it.
SUBTREE_WORDS = 50_000

#: A node with so few words is searched as a leaf.
LEAF_WORDS = 128

WORD = re.compile("[a-z\u00c0-\u00ff]+")
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

ROWS_AT_ONCE = 100_000

PAIRS = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])


def words_of(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, word, n``: runs of Latin letters, A to Z in lower case, once per text with their number; a NULL text has none."""

    def made(ids: list[int | None], words: list[str], times: list[int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(words, pa.string()), pa.array(times, pa.int64())], ["doc_id", "word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, words, times = [], [], []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = Counter(WORD.findall((text.as_py() or "").encode().translate(LOWER).decode()))
                ids += [doc_id] * len(found)
                words += found.keys()
                times += found.values()
                if len(ids) >= ROWS_AT_ONCE:
                    yield made(ids, words, times)
                    ids, words, times = [], [], []
        yield made(ids, words, times)

    return df.select(F.col(id_col).cast("long"), text_col).mapInArrow(count, "doc_id long, word string, n long")


def vocabulary(words: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """``word, n``: distinct words of at least so many characters and occurrences."""
    return words.where(F.length("word") >= least_length).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _coded(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Characters of all words in a row, and the length of each word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64), np.array([len(w) for w in words], np.int64)


def letter_counts(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One row per word: how often it holds the character of each level."""
    level = len(LETTERS) + codes % 2
    for i, letter in enumerate(LETTERS):
        level[codes == ord(letter)] = i
    rows = np.repeat(np.arange(len(lengths)), lengths)
    return np.bincount(rows * LEVELS + level, minlength=len(lengths) * LEVELS).reshape(-1, LEVELS)


def half_hashes(codes: np.ndarray, lengths: np.ndarray, shortened: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a word's first and second half; with ``shortened`` 1, as if any character between them were left out.

    Of two words that differ by one character, one half is the same.
    """
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(codes)) - np.repeat(starts, lengths)
    weights = np.random.default_rng(1).integers(1, 2**63, int(lengths.max(initial=0)) + 1, dtype=np.uint64) | np.uint64(1)
    mixed = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)

    def sums(positions: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed * weights[positions], dtype=np.uint64)])

    ahead, back = sums(place), sums(np.repeat(lengths, lengths) - 1 - place)
    whole = lengths - shortened
    salt, half, ends = whole.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93), whole // 2, starts + lengths
    return ahead[starts + half] - ahead[starts] + salt, back[ends] - back[ends - (whole - half)] + salt


def one_apart(a: str, b: str) -> bool:
    """Whether one character inserted into ``a`` or replaced there gives ``b``."""
    if a == b or len(b) - len(a) not in (0, 1):
        return False
    same = 0
    while same < len(a) and a[same] == b[same]:
        same += 1
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def _equal(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of equal values in both."""
    order = np.argsort(right, kind="stable")
    ranked = right[order]
    first, last = np.searchsorted(ranked, left, "left"), np.searchsorted(ranked, left, "right")
    times = last - first
    rows = np.repeat(np.arange(len(left)), times)
    return rows, order[np.arange(len(rows)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(first, times)]


def search(members: list[str], visitors: list[str], surplus: np.ndarray, deficit: np.ndarray, level: int = 0) -> Iterator[tuple[int, int]]:
    """Pairs of a visitor and a member one character apart, found depth first from ``level``.

    ``surplus`` and ``deficit`` tell what each visitor has left to spend.  The
    surplus goes first, so that each pair is found from one side only; words
    with the same counts are found from the lesser one.
    """
    codes, lengths = _coded(members)
    counts = letter_counts(codes, lengths)
    order = np.lexsort(counts.T[::-1])
    counts, of_member = counts[order], (half_hashes(codes, lengths, 0), half_hashes(codes, lengths, 1))
    of_member = [h[order] for pair in of_member for h in pair]
    codes, lengths = _coded(visitors)
    own, halves = letter_counts(codes, lengths), half_hashes(codes, lengths, 0)

    def leaf(low: int, high: int, at: np.ndarray) -> Iterator[tuple[int, int]]:
        likely = set()
        for i, hashes in enumerate(of_member):
            rows, places = _equal(halves[i % 2][at], hashes[low:high])
            rows, places = at[rows], places + low
            change = counts[places] - own[rows]
            spent = change[np.arange(len(change)), (change != 0).argmax(axis=1)]
            fits = (spent >= 0) & (np.maximum(change, 0).sum(axis=1) <= 1) & (np.minimum(change, 0).sum(axis=1) >= -1)
            likely.update(zip(rows[fits].tolist(), places[fits].tolist(), spent[fits].tolist()))
        for visitor, place, spent in likely:
            a, b = visitors[visitor], members[order[place]]
            if one_apart(a, b) and (spent or a < b):
                yield visitor, int(order[place])

    nodes = [(0, len(members), level, np.arange(len(visitors)), surplus, deficit)]
    while nodes:
        low, high, level, at, more, less = nodes.pop()
        if not len(at) or low == high:
            continue
        if high - low <= LEAF_WORDS or level == LEVELS:
            yield from leaf(low, high, at)
            continue
        column = counts[low:high, level]
        cuts = [0, *(np.flatnonzero(np.diff(column)) + 1).tolist(), high - low]
        for start, end in zip(cuts, cuts[1:]):
            change = column[start] - own[at, level]
            goes = (change == 0) | ((change == 1) & more) | ((change == -1) & less & ~more)
            nodes.append((low + start, low + end, level + 1, at[goes], (more & (change != 1))[goes], (less & (change != -1))[goes]))


def _subtree(word: Column, levels: int, longer: int = 0, changes: tuple[int, ...] = ()) -> Column:
    """Name of a word's subtree, or of the one that it reaches with these changes to its counts."""
    counts = [F.length(word) - F.length(F.replace(word, F.lit(letter))) + change for letter, change in zip(LETTERS[:levels], changes or (0,) * levels)]
    return F.concat_ws(",", F.length(word) + longer, *counts)


def _reachable(levels: int) -> Iterator[tuple[int, tuple[int, ...], bool, bool]]:
    """Every way through the top levels: letters more in all, changed counts, and what stays to be spent."""
    unchanged = (0,) * levels
    for longer in (0, 1):
        yield longer, unchanged, True, not longer
        for i in range(levels):
            one_more = unchanged[:i] + (1,) + unchanged[i + 1 :]
            yield longer, one_more, False, not longer
            if not longer:
                for j in range(i + 1, levels):
                    yield 0, one_more[:j] + (-1,) + one_more[j + 1 :], False, False


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: all pairs of ``words`` (word, n; distinct) one character apart, from both sides."""
    levels = 0
    while levels < len(LETTERS):
        largest = words.groupBy(_subtree(F.col("word"), levels)).count().agg(F.max("count")).first()[0]
        if (largest or 0) <= SUBTREE_WORDS:
            break
        levels += 1

    ways = F.array(*[
        F.struct(_subtree(F.col("word"), levels, longer, changes).alias("subtree"), F.lit(more).alias("surplus"), F.lit(less).alias("deficit"))
        for longer, changes, more, less in _reachable(levels)
    ])
    visits = words.select("word", "n", F.explode(ways).alias("way")).select("way.subtree", "word", "n", "way.surplus", "way.deficit", F.lit(False).alias("member"))
    members = words.select(_subtree(F.col("word"), levels).alias("subtree"), "word", "n", F.lit(False).alias("surplus"), F.lit(False).alias("deficit"), F.lit(True).alias("member"))

    def searched(group: pa.Table) -> pa.Table:
        inside = group["member"].to_numpy()
        here, guests = group.filter(pa.array(inside)), group.filter(pa.array(~inside))
        member, visitor = here["word"].to_pylist(), guests["word"].to_pylist()
        found = np.array(list(search(member, visitor, guests["surplus"].to_numpy(), guests["deficit"].to_numpy(), levels)) if member else [], np.int64).reshape(-1, 2)
        a, b = guests.take(pa.array(found[:, 0])), here.take(pa.array(found[:, 1]))
        both = [pa.chunked_array(x[c].chunks + y[c].chunks, t) for x, y, c, t in ((a, b, "word", pa.string()), (b, a, "word", pa.string()), (b, a, "n", pa.int64()))]
        return pa.Table.from_arrays(both, schema=PAIRS)

    return visits.unionByName(members).groupBy("subtree").applyInArrow(searched, "word string, near string, near_n long")


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root`` to rows of ``word`` and ``form``: where its forms lead in the end, the word itself if it has none.

    Every round doubles the length of the way that is known.
    """
    links = stored(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "spelling-links")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-links")
        if links.where("moved").isEmpty():
            return forms.join(links.select("word", "root"), "word", "left").withColumn("root", F.coalesce("root", "word"))
        links = links.drop("moved")


def variants(words: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Group the spellings among ``words`` (``word`` and ``n``, its occurrences; a word may have many rows).

    Per distinct word that is long and frequent enough: ``word``, ``form`` (its
    near word with the most occurrences, the first by code point among equals,
    if it occurs at least ``times`` as often), ``root`` (from form to form to
    the last), ``n``, ``n_near`` and ``form_n``.  NULL and empty words are left
    out; an empty table gives an empty result.
    """
    known = stored(vocabulary(words, least_length, least_count), "vocabulary")
    best = near_words(known).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    has_form = -F.col("best.less") >= times * F.col("n")
    found = stored(
        known.join(best, "word", "left").select(
            "word", F.when(has_form, F.col("best.near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(has_form, -F.col("best.less")).alias("form_n"),
        ),
        "spelling-forms",
    )
    return with_roots(found).select("word", "form", "root", "n", "n_near", "form_n")
