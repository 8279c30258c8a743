import random

import pytest
from pyspark.sql import functions as F

from framekit.llm.fingerprints import as_text, likeness, with_fingerprint


def runs(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(min(1, len(words)), len(words) - 4))}


@pytest.mark.parametrize("words, most", [(60, 0.12), (400, 0.05), (5_000, 0.04)])
def test_likeness_is_the_share_of_common_runs(spark, words, most):
    """Made-up texts that share a beginning; the root mean square error stays small and the errors even out."""
    rng, pairs = random.Random(words), []
    for i in range(200):
        text = [str(rng.randrange(10**6)) for _ in range(words)]
        kept = words * (i % 11) // 10
        pairs.append((" ".join(text), " ".join(text[:kept] + [str(rng.randrange(10**6)) for _ in range(words - kept)])))
    df = with_fingerprint(with_fingerprint(spark.createDataFrame(pairs, "a string, b string"), "a", "of_a"), "b", "of_b")
    found = df.select("a", "b", likeness(F.col("of_a"), F.col("of_b")).alias("near")).collect()
    errors = [r.near - len(runs(r.a) & runs(r.b)) / len(runs(r.a) | runs(r.b)) for r in found]
    assert (sum(e * e for e in errors) / len(errors)) ** 0.5 < most and abs(sum(errors) / len(errors)) < 0.02


def test_odd_rows(documents, odd_documents):
    df = with_fingerprint(odd_documents.withColumn("fingerprint", F.lit("clash")))
    assert df.drop("fingerprint").collect() == odd_documents.collect()
    rows = df.select("text", as_text(F.col("fingerprint")).alias("of")).collect()
    by_text = {r.text: r.of for r in rows}
    assert all(by_text[r.text] == r.of and len(r.of) == 256 for r in rows)
    assert by_text[None] == by_text[""] == by_text[" \n\t"] == "0" * 256
    assert len(set(by_text.values())) == len(by_text) - 2
    assert with_fingerprint(documents([])).count() == 0
    assert df.select(likeness(F.col("fingerprint"), F.col("fingerprint")).alias("x")).where("x <> 1").count() == 0
