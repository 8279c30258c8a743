import random

import numpy as np
from pyspark.sql import functions as F

from framekit.llm.language import PIECE, _letters, document_languages, fitted, learned, phrases, predicted, with_language
from framekit.sources.tables import read_table


def plain_phrases(text, sample):
    """Greedy longest matches found with ``in``, piece by piece."""
    total = 0
    for start in range(0, max(1, len(text)), PIECE):
        piece, at = text[start : start + PIECE], 0
        while at < len(piece):
            end = at + 1
            while end <= len(piece) and piece[at:end] in sample:
                end += 1
            total += end <= len(piece)
            at = max(at + 1, end - 1)
        total += 1
    return total


def test_phrases_equal_plain_search():
    rng = random.Random(2)
    samples = {name: "".join(rng.choice(letters) for _ in range(300)) for name, letters in (("a", "abcd "), ("b", "bcde éß"))}
    texts = ["".join(rng.choice("abcdeé xyz") for _ in range(n)) for n in (1, 3, 50, 511, 512, 513, 1500)]
    model = fitted(samples)
    expected = [[plain_phrases(_letters(t), _letters(samples[name])) for name in model.names] for t in texts]
    assert np.array_equal(phrases(texts, model), expected)


def test_held_out_accuracy(spark, data_dir):
    truth = read_table(spark, f"{data_dir}/sf0.01", "documents", ["doc_id", "lang"])
    found = document_languages(spark, f"{data_dir}/sf0.01").where("held_out").join(truth, "doc_id")
    right, rows = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows > 200 and right > 0.98


def test_odd_rows(documents, odd_documents):
    model = learned(odd_documents)
    rows = with_language(odd_documents.withColumn("score", F.lit("clash")), model).collect()
    assert len(rows) == odd_documents.count() and all(0 <= r.score <= 1 for r in rows)
    assert {r.lang_pred for r in rows if r.doc_id in (2, 3, 4)} == {"und"}
    assert {r.lang_pred for r in rows if r.doc_id == 5} == {"en"}
    nothing = learned(documents([]))
    assert with_language(documents([]), nothing).count() == 0
    assert predicted(["some text"], nothing) == (["und"], [0.0])


def test_only_letters_make_a_language():
    model = fitted({"en": "some words", "fr": "des mots"})
    assert predicted(["12 ²½ _-", "² some words", "", None], model)[0] == ["und", "en", "und", "und"]
