import re
from collections import Counter
from math import exp, log, log10, log2
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from framekit.llm import scoring
from framekit.llm.scoring import CONTEXTS, JUDGED, LEAD, ROW_BITS, TRUST, Model, Words, byte_costs, coded, document_scores, huffman, mixed, scored, text_bits


def tokens(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def check_base(rows, texts, learns):
    count = Counter(t for text, learn in zip(texts, learns) if learn for t in tokens(text))
    everything = sum(count.values())
    expected = Counter()
    for text, learn in zip(texts, learns):
        own = tokens(text)
        base = sum(log10((count[t] + 1) / (everything + len(count) + 1)) for t in own)
        expected[len(own), sum(t in count for t in own), everything, round(base, 4)] += 1
    assert Counter((r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in rows) == expected


def test_word_model_equals_plain_counts_and_mixing_beats_byte_frequencies(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()
    rows = document_scores(spark, f"{data_dir}/sf0.01").collect()
    check_base(rows, [d.text for d in documents], [crc32(str(d.doc_id).encode()) % 7 != 2 for d in documents])
    texts = [b" ".join((d.text or "").encode().lower().split()) for d in documents if crc32(str(d.doc_id).encode()) % 7 == 2]
    count = Counter(b"".join(texts))
    entropy = -sum(n * log2(n / count.total()) for n in count.values())
    assert -sum(r.score for r in rows if r.held_out) < 0.7 * entropy * log10(2)


def test_probabilities_of_all_bytes_sum_to_one():
    rng = np.random.default_rng(1)
    code = huffman(rng.integers(0, 1000, 256))
    model = Model(code, rng.integers(-60, 60, (CONTEXTS << ROW_BITS) * 256).astype(np.int8))
    before = LEAD + b"some words that were read first " * 20
    whole = text_bits([before + bytes([b]) for b in range(256)], model) - text_bits([before], model)
    assert sum(2.0**-b for b in whole) == pytest.approx(1, abs=1e-3)
    # A text's bits do not depend on the texts read with it.
    assert text_bits([coded([]), before, coded([])], model)[[0, 2]] == pytest.approx(text_bits([coded([])], model)[0])


def test_odd_rows(spark, documents, odd_documents):
    df = odd_documents.selectExpr("*", "coalesce(doc_id, 0) % 2 = 1 AS learns", "1 AS score")
    own = df.collect()
    rows = scored(df, "learns").collect()
    check_base(rows, [r.text for r in own], [r.learns for r in own])
    assert all(r.score < 0 for r in rows)
    unseen = scored(df.selectExpr("doc_id", "text", "false AS learns"), "learns").collect()
    assert {r.n_known for r in unseen} == {0} and len(unseen) == len(own)
    assert scored(df.limit(0), "learns").count() == 0


def test_the_end_counts_where_other_words_are_more_frequent(documents, monkeypatch):
    monkeypatch.setattr(scoring, "COMMON_WORDS", 2)
    rows = scored(documents([(1, "a b c " * 9), (2, "a b c")]).withColumn("learns", F.lit(True)), "learns").collect()
    assert {r.doc_id: r.n_known for r in rows} == {1: 28, 2: 4}


def test_mixing_of_spelled_and_named_words_equals_a_plain_loop():
    rng = np.random.default_rng(3)
    model = Model(huffman(rng.integers(0, 1000, 256)), rng.integers(-30, 30, (CONTEXTS << ROW_BITS) * 256).astype(np.int8))
    count = {b"a": 40, b"bb": 9, b"ccc": 2}
    table = Words({word: log(n + 1) for word, n in count.items()}, log(11), log(70))
    texts = [[], [b"a"], [b"new"], [b"a", b"new", b"bb", b"a", b"ccc", b"bb"] * 5, [b"bb", b"a"]]
    scores, _, later, *_ = mixed(texts, model, table)
    for words, found, rest in zip(texts, scores, later):
        costs = iter(byte_costs([coded(words)], model))
        spelled = [exp(-sum(next(costs) for _ in range(len(word) + 1))) for word in words or [b""]]
        end, total, seen = 11 / 70, 0.0, []
        for i, (word, own) in enumerate(zip(words or [b""], spelled)):
            named = (count[word] + 1) / 70 if word in count else 0 if word else end
            if word:
                named *= (1 if i else 1 - end) * (1 if i < len(words) - 1 else end / (1 - end))
            trusts = [0.5]
            for step in range(JUDGED):
                told = [t[step] * s / (t[step] * s + (1 - t[step]) * n) for t, s, n in seen]
                trusts.append((TRUST + sum(told)) / (2 * TRUST + len(seen)))
            total += log(trusts[-1] * own + (1 - trusts[-1]) * named)
            if named:
                seen.append((trusts, own, named))
        assert found == pytest.approx(total, abs=1e-3)
        assert {word: len(odds) for word, odds in rest.items()} == Counter(word.decode() for word in words if word == b"new")


def test_words_looked_up_count_like_those_at_hand(documents, monkeypatch):
    df = documents([(i, word) for i, word in enumerate(["a", "a", "a", "b", "b", "some-long-word", None, "never"])]).withColumn("learns", F.col("doc_id") < 7)
    at_hand = {r.doc_id: r.score for r in scored(df, "learns").collect()}
    monkeypatch.setattr(scoring, "COMMON_WORDS", 1)
    assert {r.doc_id: r.score for r in scored(df, "learns").collect()} == pytest.approx(at_hand)


def test_more_text_gives_better_scores(spark, data_dir):
    fold = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    df = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("doc_id IS NOT NULL")

    def held_out(learns):
        return scored(df.where(~fold | learns).withColumn("learns", fold), "learns").where("NOT learns").agg(F.sum("score")).first()[0]

    assert held_out(F.lit(True)) > held_out(F.col("doc_id") % 10 == 0)
