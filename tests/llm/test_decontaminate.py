import random

import pytest

from framekit.llm.decontaminate import alignment_scores, leaks, without_leaks


def plain_alignment(piece, passage):
    """Smith-Waterman cell by cell."""
    best, above = 0, [0] * (len(passage) + 1)
    for a in piece:
        row = [0]
        for j, b in enumerate(passage):
            row.append(max(0, above[j] + (1 if a == b else -1), above[j + 1] - 1, row[j] - 1))
        best, above = max(best, *row), row
    return best / len(piece)


def test_alignment_equals_plain_table():
    rng = random.Random(6)
    pairs = [([rng.choice("abcd") for _ in range(rng.randint(3, 30))], [rng.choice("abcd") for _ in range(rng.randint(1, 50))]) for _ in range(60)]
    scores = alignment_scores([" ".join(a) for a, _ in pairs], [" ".join(b) for _, b in pairs])
    assert scores.tolist() == pytest.approx([plain_alignment(a, b) for a, b in pairs])


def test_copies_are_found_and_clean_texts_left(spark, documents, odd_documents):
    rng = random.Random(7)
    text = lambda n: [f"w{int(rng.expovariate(0.01))}" for _ in range(n)]
    items = [text(rng.randint(15, 60)) for _ in range(20)] + [text(200)]
    rows = [(i, " ".join(text(300)).title()) for i in range(100, 200)]
    for i, item in enumerate(items):
        edited = [f"x{rng.random()}" if k % 7 == 3 else w for k, w in enumerate(item)]
        rows += [(i, " ".join(text(i * 13) + item + text(50)).upper()), (1000 + i, ", ".join(text(70) + edited))]
    rows += [(2000 + i, " ".join(items[0])) for i in range(40)]
    bench = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(90, None), (91, ""), (None, "two words"), (3, " ".join(items[3]))], "item_id long, text string")
    df = documents(rows).unionByName(odd_documents.where("doc_id IS NULL OR doc_id > 3"))
    found = {(r.doc_id, r.item_id): r.score for r in leaks(df, bench).collect()}
    expected = {(i, i) for i in range(21)} | {(1000 + i, i) for i in range(21)} | {(2000 + i, 0) for i in range(40)}
    assert set(found) == expected
    assert all(score == 1 for (doc, _), score in found.items() if not 1000 <= doc < 2000)
    # Rows that share an id with a leaked text stay: their own texts are clean.
    assert without_leaks(df, bench).count() == df.count() - len(expected)
    assert leaks(df, bench.limit(0)).count() == leaks(documents([]), bench).count() == 0


def test_a_shared_phrase_is_no_copy(spark, documents):
    """Neither the end of a long item nor a phrase of a short one makes a text a copy."""
    long = [f"w{i}" for i in range(64)] + ["of", "the", "following"]
    bench = spark.createDataFrame([(1, " ".join(long)), (2, "which one of these is it"), (3, "name the capital")], "item_id long, text string")
    rows = [(i, f"text {i} says one of the following and one of these too") for i in range(20)]
    rows += [(100, " ".join(["x", *long, "y"])), (101, " ".join(long[20:])), (102, "now which one of these is it then"), (103, "please name the capital now")]
    assert {(r.doc_id, r.item_id) for r in leaks(documents(rows), bench).collect()} == {(100, 1), (101, 1), (102, 2), (103, 3)}


@pytest.mark.parametrize("variants", [1, 12])
def test_edited_copies_that_occur_often(spark, documents, variants):
    """One verbatim copy, and many with every fifth word changed; also when many items share all but their last words."""
    item = [f"w{i}" for i in range(40)]
    bench = [(v, " ".join([*item, f"v{v}", f"u{v}"])) for v in range(variants)]
    rows = [(0, " ".join(item))] + [(i, " ".join(f"x{i}" if k % 5 == 4 else w for k, w in enumerate(item))) for i in range(1, 101)]
    found = leaks(documents(rows), spark.createDataFrame(bench, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, v) for i in range(101) for v in range(variants)}
