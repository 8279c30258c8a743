import random

import pytest

from framekit.llm import spelling
from framekit.llm.spelling import one_apart, variants, words_of


def expected(counts, times=5):
    """Every word compared with every other."""
    known = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in known if one_apart(w, v) or one_apart(v, w)] for w in known}
    best = {w: min(own, key=lambda v: (-known[v], v)) for w, own in near.items() if own}
    form = {w: v for w, v in best.items() if known[v] >= times * known[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}


@pytest.fixture(scope="module")
def counts():
    """Made-up words over few letters, so that many are one character apart or hold the same letters."""
    rng = random.Random(2)
    words = {"".join(rng.choice("enatüz") for _ in range(rng.randint(5, 8))) for _ in range(500)}
    words |= {w[:i] + rng.choice(["", "q", "e", "é"]) + w[i + rng.randint(0, 1) :] for w in words for i in (1, 4, len(w))}
    return {w: 5 ** rng.randint(0, 6) + rng.randint(0, 1) for w in words} | {"x" * 40_000: 9, "x" * 39_999: 50, "": 7}


@pytest.mark.parametrize("subtree, leaf", [(50_000, 128), (20, 2), (0, 1)])
def test_near_words(spark, monkeypatch, counts, subtree, leaf):
    monkeypatch.setattr(spelling, "SUBTREE_WORDS", subtree)
    monkeypatch.setattr(spelling, "LEAF_WORDS", leaf)
    monkeypatch.setattr(spelling, "LETTERS", "enat")
    monkeypatch.setattr(spelling, "LEVELS", 6)
    words = spark.createDataFrame([(w, part, "clash") for w, n in counts.items() for part in (1, n - 1)], "word string, n long, form string")
    found = variants(words)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in found.collect()} == expected(counts)


def test_one_apart():
    assert one_apart("abc", "abbc") and one_apart("abc", "abcd") and one_apart("abc", "xbc") and one_apart("abc", "abx")
    assert not any(one_apart(*pair) for pair in [("abc", "abc"), ("abc", "ab"), ("abc", "acb"), ("abc", "abcde"), ("abc", "xabx")])


def test_words_of_texts(documents, odd_documents):
    rows = words_of(documents([(1, "Énorme ÉNORME naïve3x naïve, It's a TEST"), (2, None), (3, "")])).collect()
    assert {r.word: r.n for r in rows} == {"Énorme": 2, "naïve": 2, "x": 1, "it": 1, "s": 1, "a": 1, "test": 1}
    assert variants(words_of(odd_documents), least_length=4).collect() == [("word", None, "word", 30_000, 0, None)]
    assert variants(words_of(documents([]))).collect() == []
