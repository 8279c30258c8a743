"""Secret scanning: patterns, and a small convolutional network for what they miss.

Three patterns find secrets of known form.  Every other long token is a
candidate: a character-level convolutional network slides over it and the text
around it, and its highest score tells how much the token looks like a secret
or ends in one, as paths do.  The network is
trained on findings labelled by the patterns.  Each is also shown without its
surroundings, so that a value counts without the keyword that usually stands
before it.  It starts with a few thousand findings, seen many times; then tasks
go on with all the others, each with a share of them, and their networks are
averaged.  Scores are calibrated on all findings kept out of the training, and the
threshold is the highest that still finds ``MIN_RECALL`` of the secrets among them.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framekit.sources.tables import read_table, stored

#: Kind, pattern, group that is measured, and characters it needs.
PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    # A run of [0-9a-f] matches whole or not at all, so its length may stand in the pattern.
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
]

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")

#: Characters read at once before a stretch of the candidate, of it and after it; the next stretch begins so many further.
BEFORE, VALUE, AFTER = 24, 40, 8
SLIDE = 8

#: Findings that the network starts with, at most; half of them secrets.  All go on to train it, about so many in a task.
FIRST_FINDINGS = 4_000
SHARE = 20_000

#: One finding in so many is kept out of the training, unless its label has fewer than ``FEW``.
KEPT_OUT = 4
FEW = 40
MIN_RECALL = 0.95

#: Share of other tokens that may look like secrets where the threshold has a choice.
MAX_FALSE = 0.001

#: What keys are written in: hexadecimal, letters and digits of one case or both, and base64 with either pair of signs.
ALPHABETS = [
    digits + letters for digits, letters in [
        (b"0123456789", b"abcdef"), (b"0123456789", b"ABCDEF"),
        (b"0123456789", string.ascii_lowercase.encode()), (b"0123456789", string.ascii_uppercase.encode()),
        (b"0123456789", string.ascii_letters.encode()), (b"0123456789+/", string.ascii_letters.encode()), (b"0123456789-_", string.ascii_letters.encode()),
    ]
]

#: Character classes: digits, hexadecimal letters and other letters by case, single signs, all others, and a mark for places in the value.
SIGNS = " \n\"'=:+/_-.,"
CLASSES = 6 + len(SIGNS) + 2
FILTERS, WIDTH = 24, 5

SPANS = "array<struct<kind string, start int, end int>>"


def _class_table() -> np.ndarray:
    table = np.full(128, CLASSES - 2, np.int8)
    for code in range(128):
        c = chr(code)
        if c.isdigit():
            table[code] = 1
        elif c.isalpha():
            table[code] = (2 if c in "abcdef" else 3) if c.islower() else (4 if c in "ABCDEF" else 5)
        elif c in SIGNS:
            table[code] = 6 + SIGNS.index(c)
    table[0] = 0  # what pads a short candidate
    return table


CLASS_OF = _class_table()


class Detector(NamedTuple):
    """Weights of the network, its calibration and its threshold."""

    filters: np.ndarray
    filter_bias: np.ndarray
    out: np.ndarray
    bias: float
    scale: float
    threshold: float


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """What the patterns find, by start, then kind as listed."""
    spans = []
    for order, (kind, pattern, group, least) in enumerate(PATTERNS):
        spans += [(m.start(), order, kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def candidates(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """Long tokens that no pattern covers; ``spans`` are in the order of their starts."""
    found, reach, following = [], 0, 0
    for m in CANDIDATE.finditer(text):
        while following < len(spans) and spans[following][1] < m.end():
            reach = max(reach, spans[following][2])
            following += 1
        if reach <= m.start():
            found.append(m.span())
    return found


def window(text: str, start: int, end: int) -> bytes:
    """The candidate, padded, between what stands before and after it."""
    parts = (text[max(0, start - BEFORE) : start].rjust(BEFORE), text[start : min(end, start + VALUE)].ljust(VALUE, "\0"), text[end : end + AFTER].ljust(AFTER))
    return "".join(parts).encode("ascii", "replace")


def windows_over(text: str, start: int, end: int) -> list[bytes]:
    """Windows that together show the whole candidate."""
    last = max(start, end - VALUE)
    return [window(text, at, min(end, at + VALUE)) for at in [*range(start, last, SLIDE), last]]


def _coded(windows: list[bytes]) -> np.ndarray:
    """Per position and window the character classes under the filter, as one-hot rows."""
    classes = CLASS_OF[np.frombuffer(b"".join(windows), np.uint8).reshape(len(windows), -1)]
    hot = np.eye(CLASSES, dtype=np.float32)[classes]
    hot[:, BEFORE : BEFORE + VALUE, -1] = 1
    # What a filter covers lies in one piece, so each position copies a single run.
    rows = hot.reshape(len(windows), -1)
    return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(rows, CLASSES * WIDTH, axis=1)[:, ::CLASSES].swapaxes(0, 1))


def _pooled(inputs: np.ndarray, filters: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strongest and mean answer of each filter, and its answers at all positions."""
    # One product over all positions; a stack of small ones takes several times as long.
    answers = (inputs.reshape(-1, inputs.shape[2]) @ filters).reshape(*inputs.shape[:2], -1)
    answers += bias
    np.maximum(answers, 0, out=answers)
    return np.concatenate([answers.max(axis=0), answers.mean(axis=0)], axis=1), answers


def logits(windows: list[bytes], model: Detector) -> np.ndarray:
    found = [np.empty(0)]
    for at in range(0, len(windows), 1024):
        found.append(_pooled(_coded(windows[at : at + 1024]), model.filters, model.filter_bias)[0] @ model.out + model.bias)
    return np.concatenate(found)


def probabilities(windows: list[bytes], model: Detector) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(model.scale * logits(windows, model), -30, 30)))


def _fitted(parameters: list[np.ndarray], windows: list[bytes], labels: np.ndarray, rng: np.random.Generator, epochs: int, pace: float) -> list[np.ndarray]:
    """The network's parameters after so many passes over labelled windows."""
    shown = np.array(windows, object)
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())).astype(np.float32)
    parameters = list(parameters)
    first, second, step = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters], 0
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(len(labels)), -(-len(labels) // 128)):
            filters, bias, out, shift = parameters
            # Coded anew each time, as all windows at once would take a gigabyte.
            inputs = _coded(list(shown[part]))
            pooled, answers = _pooled(inputs, filters, bias)
            error = weight[part] * (1 / (1 + np.exp(-np.clip(pooled @ out + shift, -30, 30))) - labels[part]) / len(part)
            # Equal strongest answers share what the strongest one is told.
            strongest = answers == pooled[:, :FILTERS]
            back = strongest * (error[:, None] * out[:FILTERS] / strongest.sum(axis=0, dtype=np.float32))
            back += error[:, None] * out[FILTERS:] / np.float32(len(answers))
            back *= answers > 0
            flat = inputs.reshape(-1, inputs.shape[2])
            slopes = [flat.T @ back.reshape(len(flat), -1), back.sum(axis=(0, 1)), error @ pooled, error.sum(keepdims=True)]
            step += 1
            for i, slope in enumerate(slopes):  # Adam
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                rate = pace * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                parameters[i] = (parameters[i] - rate * first[i] / (np.sqrt(second[i]) + 1e-8)).astype(np.float32)
    return parameters


def bare(windows: list[bytes]) -> list[bytes]:
    """The same values without their surroundings."""
    return [b" " * BEFORE + w[BEFORE : BEFORE + VALUE] + b" " * AFTER for w in windows]


def calibrated(model: Detector, raw: np.ndarray, truth: np.ndarray, times: np.ndarray) -> Detector:
    """``model`` with scale and threshold from answers to findings that it was not trained on, each given so many times."""
    # Targets just short of 0 and 1 keep the scale finite where the classes are apart.
    wanted = np.where(truth, 1 - 1 / (times[truth].sum() + 2), 1 / (times[~truth].sum() + 2))
    scales = np.geomspace(0.01, 100, 80)
    loss = [np.average(np.logaddexp(0, s * raw) - wanted * s * raw, weights=times) for s in scales]
    scale = float(scales[int(np.argmin(loss))])

    def ranked(label: np.ndarray, share: float) -> float:
        order = np.argsort(raw[label])
        upto = np.cumsum(times[label][order])
        return raw[label][order][np.searchsorted(upto, share * (upto[-1] - 1), side="right")]

    recalled, others = ranked(truth, 1 - MIN_RECALL), ranked(~truth, 1 - MAX_FALSE)
    between = scale * min(recalled, (recalled + others) / 2)
    return model._replace(scale=scale, threshold=float(1 / (1 + np.exp(-np.clip(between, -30, 30)))))


def trained(windows: list[bytes], secret: list[bool], seed: int = 5, epochs: int = 30) -> Detector | None:
    """Network fitted to labelled windows; None unless both labels occur at least four times."""
    labels = np.array(secret, np.float32)
    if min(labels.sum(), len(labels) - labels.sum()) < 4:
        return None
    rng = np.random.default_rng(seed)
    held = np.zeros(len(labels), bool)
    for label in (0, 1):
        own = rng.permutation(np.flatnonzero(labels == label))
        held[own[: max(1, len(own) // 4)]] = True
    kept, apart = [w for w, h in zip(windows, held) if not h], [w for w, h in zip(windows, held) if h]
    parameters = [
        rng.normal(0, 0.2, (CLASSES * WIDTH, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
        rng.normal(0, 0.2, 2 * FILTERS).astype(np.float32), np.zeros(1, np.float32),
    ]
    parameters = _fitted(parameters, kept + bare(kept), np.tile(labels[~held], 2), rng, epochs, 0.01)
    model = Detector(*parameters[:3], float(parameters[3][0]), 1.0, 0.5)
    # Held-out windows count with and without surroundings, as in training.
    truth = np.tile(labels[held], 2) == 1
    return calibrated(model, logits(apart + bare(apart), model), truth, np.ones(len(truth)))


def trained_on_all(findings: DataFrame) -> Detector | None:
    """Network trained and calibrated on all ``labelled_findings``; None where a label does not occur."""
    sizes = {r["secret"]: r["count"] for r in findings.groupBy("secret").count().collect()}
    few = F.col("secret").isin([label for label, size in sizes.items() if size < FEW])
    kept_out = F.col("rank") % KEPT_OUT == 0
    learning = findings.where(~kept_out | few)
    first = {
        label: [bytes(r["seen"]) for r in learning.where(F.col("secret") == label).orderBy("rank", "seen").limit(FIRST_FINDINGS // 2).collect()]
        for label in (True, False)
    }
    start = trained(*varied(first[True] + first[False], [True] * len(first[True]) + [False] * len(first[False])))
    if start is None:
        return None
    shapes = [start.filters, start.filter_bias, start.out, np.array([start.bias], np.float32)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: dict[bool, list[bytes]] = {True: [], False: []}
        for batch in batches:
            for seen, secret in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own[secret].append(seen)
        if not own[True] and not own[False]:
            return
        rng, shown = np.random.default_rng(11), []
        for label in (True, False):
            # The rarer label is repeated, with other values, up to a quarter of what is shown.
            known = sorted(own[label])
            pool, missing = known + first[label], max(0, len(own[not label]) // 3 - len(known))
            shown += [(one_form(w, label, rng), label) for w in [*known, *(pool[i] for i in rng.integers(len(pool), size=missing))]]
        labels = np.array([label for _, label in shown], np.float32)
        if 0 < labels.mean() < 1:
            values = np.concatenate([p.ravel() for p in _fitted(shapes, [w for w, _ in shown], labels, rng, 1, 0.001)])
            # Whole numbers add up to the same sum in any order.
            whole = np.round(values.astype(np.float64) * 2**32).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(whole))), pa.array(whole)], ["place", "value"])

    shares = math.ceil(sum(sizes.values()) / SHARE)
    each = learning.select("seen", "secret").repartition(shares, "seen").mapInArrow(learn, "place long, value long")
    sums = each.groupBy("place").agg(F.sum("value").alias("value"), F.count(F.lit(1)).alias("n")).orderBy("place").collect()
    model = start
    if sums:
        mean = np.array([r["value"] / r["n"] / 2**32 for r in sums], np.float32)
        filters, filter_bias, out, bias = np.split(mean, np.cumsum([p.size for p in shapes])[:-1])
        model = start._replace(filters=filters.reshape(start.filters.shape), filter_bias=filter_bias, out=out, bias=float(bias[0]))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shown, labels = [], []
            for seen, secret, rank in zip(*(c.to_pylist() for c in batch.columns)):
                forms = [seen, *other_forms(seen, secret, np.random.default_rng(rank))]
                shown += forms + bare(forms)
                labels += [secret] * (2 * len(forms))
            steps = np.round(np.clip(logits(shown, model), -100, 100) * 100).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(labels, pa.bool_()), pa.array(steps)], ["secret", "step"])

    # Answers are counted in steps of a hundredth, so that the driver gets a table of bounded size.
    answers = findings.where(kept_out | few).select("seen", "secret", "rank").mapInArrow(answer, "secret boolean, step long")
    counted = answers.groupBy("secret", "step").count().orderBy("secret", "step").collect()
    truth = np.array([r["secret"] for r in counted], bool)
    if truth.all() or not truth.any():
        return start
    return calibrated(model, np.array([r["step"] / 100 for r in counted]), truth, np.array([r["count"] for r in counted], float))


def varied(windows: list[bytes], secret: list[bool], seed: int = 7) -> tuple[list[bytes], list[bool]]:
    """Add findings with other values in the same places.

    Secrets get random values of every alphabet that keys are written in, since
    the patterns know only some.  Other tokens are also shown as numbers, in
    capitals and right after a key, so that none of these passes for one.
    """
    rng = np.random.default_rng(seed)
    added = [(other, is_secret) for seen, is_secret in zip(windows, secret) for other in other_forms(seen, is_secret, rng)]
    return [*windows, *(w for w, _ in added)], [*secret, *(s for _, s in added)]


def other_forms(seen: bytes, is_secret: bool, rng: np.random.Generator) -> list[bytes]:
    """The window with other values in its place."""
    value, after = seen[BEFORE : BEFORE + VALUE], seen[BEFORE + VALUE :]
    others = [value.upper(), value.capitalize(), _drawn(b"0123456789", rng)] if not is_secret else [_drawn(_alphabet(rng), rng) for _ in range(3)]
    added = [seen[:BEFORE] + other + after for other in others]
    if not is_secret:
        key = _drawn(_alphabet(rng), rng).rstrip(b"\0")
        added += [(key + b" and ").rjust(BEFORE)[-BEFORE:] + other + after for other in (value, others[-1])]
    return added


def one_form(seen: bytes, is_secret: bool, rng: np.random.Generator) -> bytes:
    """The window as it is or in another form, with or without its surroundings."""
    forms = [seen, *other_forms(seen, is_secret, rng)]
    form = forms[rng.integers(len(forms))]
    return form if rng.integers(2) else bare([form])[0]


def _alphabet(rng: np.random.Generator) -> bytes:
    return ALPHABETS[rng.integers(len(ALPHABETS))]


def _drawn(alphabet: bytes, rng: np.random.Generator) -> bytes:
    """A random value of 16 characters or more, as a window shows it."""
    return rng.choice(np.frombuffer(alphabet, np.uint8), min(VALUE, rng.integers(16, 65))).tobytes().ljust(VALUE, b"\0")


def any_window(text: str, start: int, end: int) -> bytes:
    """One window of the candidate, the same one in every run, so that long tokens do not outweigh the others."""
    shown = windows_over(text, start, end)
    return shown[xxhash.xxh64_intdigest(shown[0]) % len(shown)]


def labelled_findings(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``seen, secret, rank``: the different windows around all pattern findings (secret) and other candidates (not), and their hashes."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for text in batch.column(0).to_pylist():
                spans = pattern_spans(text or "")
                values = [CANDIDATE.search(text, start, end) for _, start, end in spans]
                found.update((any_window(text, *value.span()), True) for value in values if value)
                found.update((any_window(text, start, end), False) for start, end in candidates(text or "", spans))
            seen, secret = [w for w, _ in found], [s for _, s in found]
            ranks = pa.array([xxhash.xxh64_intdigest(w) >> 1 for w in seen], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(seen, pa.binary()), pa.array(secret, pa.bool_()), ranks], ["seen", "secret", "rank"])

    return stored(df.select(text_col).mapInArrow(find, "seen binary, secret boolean, rank long").distinct(), "secret-findings")


def secrets(df: DataFrame, model: Detector | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, spans``: secrets of every text, as kind, start and end in characters, by start.

    Kinds are those of ``PATTERNS``, and ``model`` for tokens that only the
    network finds.  Whole texts are read; a NULL or empty text has no spans.
    Without a model only the patterns count.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, places, windows = [], [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                found.append(pattern_spans(text or ""))
                for start, end in candidates(text or "", found[i]) if model else []:
                    places.append((i, start, end, len(windows)))
                    windows += windows_over(text, start, end)
            if places:
                highest = np.maximum.reduceat(probabilities(windows, model), [first for *_, first in places])
                for (i, start, end, _), p in zip(places, highest):
                    if p >= model.threshold:
                        found[i].append(("model", start, end))
            spans = [[{"kind": k, "start": s, "end": e} for k, s, e in sorted(own, key=lambda x: x[1])] for own in found]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return df.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(scan, f"doc_id long, spans {SPANS}")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of all documents: counts per pattern, a digest of what the patterns find, and all spans."""
    documents = read_table(spark, root, "documents", ["doc_id", "text"])
    found = secrets(documents, trained_on_all(labelled_findings(documents)))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(kind) for kind, *_ in PATTERNS),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "model")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
