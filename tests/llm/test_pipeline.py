import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_on_odd_rows(spark, odd_documents, documents, tmp_path):
    rng = random.Random(2)
    text = lambda n: " ".join(f"w{rng.randrange(5000)}x" for _ in range(n))
    items = [text(30) for _ in range(3)]
    clean = {i: text(120) for i in range(100, 160)}
    rows = [(i, t, "en", f"s{i % 3}") for i, t in clean.items()]
    rows += [(200, clean[100] + " changed", "en", "s0"), (201, f"{text(40)} {items[1]} {text(40)}", "en", "s1"), (202, "123 456", "en", "s2")]
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(rows).unionByName(odd_documents)
    # Names that the stages use themselves; the values must stay with their rows.
    clashing = ("text_hash", "copies", "row_key", "cell", "shard_ends", "lang_pred", "score", "leaked_id", "leaked_text", "row", "col")
    docs = docs.withColumns({name: F.concat_ws("/", F.lit(name), "doc_id", "lang") for name in clashing})
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        # The shard is new and comes last.
        assert out.columns == (docs.columns if name != "sharding" else [c for c in docs.columns if c != "shard"] + ["shard"])
        docs = spark.createDataFrame(out.collect(), out.schema)
        kept[name] = Counter(r.doc_id for r in docs.collect())
        assert docs.where(" OR ".join(f"`{name}` <> concat_ws('/', '{name}', doc_id, lang)" for name in clashing)).count() == 0
    language, near, leaks, mixed, shards = kept.values()
    assert not {2, 3, 4, 202} & set(language) and language[1] == 3
    assert 200 not in near and near[1] == 2 and set(clean) <= set(near)
    assert 201 not in leaks and set(leaks) == set(near) - {201}
    assert set(mixed) <= set(leaks) and max(mixed[i] for i in clean) <= 3 and mixed == shards
    assert {r["shard"] for r in docs.collect()} <= set(range(24))


def test_run(spark, data_dir):
    out = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert out.count() > 0 and out.columns[-1] == "shard"
