from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from framekit.llm import merkle
from framekit.llm.merkle import leaf_digest, proofs

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*[row[c] for c in COLUMNS[:-1]], text)))


def levels(digests):
    built = [digests]
    while len(built[-1]) > 1:
        built.append([digest(*built[-1][i : i + 3]) for i in range(0, len(built[-1]), 3)])
    return built


def siblings(built, spot):
    for level in built[:-1]:
        run = spot - spot % 3
        yield level[run:spot], level[spot + 1 : run + 3]
        spot //= 3


def expected(rows, received):
    """Every row's leaf, subroot, root, proof digest, folded root and whether they agree, one row at a time."""
    sources = defaultdict(list)
    for row in rows:
        sources[row.source].append((row.doc_id is not None, row.doc_id or 0, leaf(row, row.text), leaf(row, received(row))))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: levels([own[2] for own in sorted(sources[name])]) for name in names}
    top = levels([trees[name][-1][0] for name in names])
    found = []
    for place, name in enumerate(names):
        for spot, (known, doc_id, whole, folded) in enumerate(sorted(sources[name])):
            way = [*siblings(trees[name], spot), *siblings(top, place)]
            for before, after in way:
                folded = digest(*before, folded, *after)
            passed = digest(*(s for before, after in way for s in before + after))
            found.append((doc_id if known else None, whole, trees[name][-1][0], top[-1][0], passed, folded, folded == top[-1][0]))
    return found


def manifest(df):
    """Every second document is received without its spaces."""
    received = F.when(F.col("doc_id") % 2 == 0, F.translate("text", " ", "")).otherwise(F.col("text"))
    columns = [F.col(c) for c in COLUMNS[:-1]]
    return proofs(df.select("source", "doc_id", leaf_digest(*columns, F.col("text")).alias("leaf"), leaf_digest(*columns, received).alias("received")))


def compare(df):
    known = lambda row: tuple("" if v is None else str(v) for v in row)
    wanted = expected(df.collect(), lambda r: r.text.replace(" ", "") if r.doc_id is not None and r.doc_id % 2 == 0 and r.text else r.text)
    assert sorted(map(known, manifest(df).collect())) == sorted(map(known, wanted))


@pytest.mark.parametrize("block_levels", [1, 7])
def test_proofs(documents, monkeypatch, block_levels):
    """A source with most rows, many small ones, and one of a single row; also in blocks so small that several lie above each other."""
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", block_levels)
    monkeypatch.setattr(merkle, "BLOCK", 3**block_levels)
    monkeypatch.setattr(merkle, "ROWS_PER_CELL", 10)
    rows = [(i * 7 % 101, f"text {i}", "en", ["hot", "hot", f"s{i % 11}", None][i % 4] if i else "é alone") for i in range(101)]
    compare(documents(rows))


def test_odd_rows(documents, odd_documents):
    compare(odd_documents)
    compare(documents([(3, "alone in the table", "en", "a")]))
    assert manifest(documents([])).collect() == []
