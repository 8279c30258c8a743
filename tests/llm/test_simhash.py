import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from framekit.llm import simhash


def plain_groups(prints, max_bits=3):
    """Smallest fingerprint reachable from each, comparing all pairs."""
    label = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            low = min(label[b] for b in prints if (a ^ b).bit_count() <= max_bits)
            changed |= low < label[a]
            label[a] = min(label[a], low)
    return label


def test_fingerprint_by_definition(spark):
    text = "The quick\tBROWN fox Über  the\x0blazy dog the quick brown fox"
    words = text.translate({c: c + 32 for c in range(65, 91)}).replace("\t", " ").replace("\x0b", " ").split()
    shingles = [(" ".join(words[i : i + 3]),) for i in range(len(words) - 2)]
    hashes = [r[0] % 2**64 for r in spark.createDataFrame(shingles, "s string").select(F.xxhash64("s")).collect()]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize("max_bits", [1, 3, 5])
def test_bit_sliced_comparison_equals_popcounts(max_bits):
    rng = np.random.default_rng(max_bits)
    base = rng.integers(0, 2**64, 4, np.uint64)
    prints = np.concatenate([base[i % 4 : i % 4 + 1] ^ np.uint64(sum(1 << int(b) for b in set(rng.integers(0, 64, i % 9)))) for i in range(300)])
    group = np.sort(rng.integers(0, 5, 300))
    a, b = simhash.links(prints, group, max_bits)
    expected = {
        (i, j) for i in range(300) for j in range(i + 1, 300)
        if group[i] == group[j] and int(prints[i] ^ prints[j]).bit_count() <= max_bits
    }
    assert set(zip(a.tolist(), b.tolist())) == expected


def test_groups_equal_all_pairs_also_in_crowded_buckets(spark, monkeypatch):
    # A low limit makes the search file crowded buckets by more bits.
    monkeypatch.setattr(simhash, "BUCKET", 20)
    rng = random.Random(4)
    prints = {rng.getrandbits(64) for _ in range(100)}
    centre = rng.getrandbits(64)
    for _ in range(250):
        prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(6))))
    chain = rng.getrandbits(64)
    for bits in range(0, 60, 3):
        chain ^= 7 << bits
        prints.add(chain)
    df = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p,) for p in prints], "fingerprint long")
    found = simhash.connected_components(df, simhash.linked_prints(df), "fingerprint").collect()
    groups, expected = {}, {}
    for r in found:
        groups.setdefault(r.component, set()).add(r.fingerprint % 2**64)
    for p, low in plain_groups(prints).items():
        expected.setdefault(low, set()).add(p)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


def test_near_copies_meet_and_odd_rows(documents, odd_documents):
    rng = random.Random(1)
    text = [f"w{rng.randrange(9000)}" for _ in range(400)]
    edited = [*text[:200], "changed", *text[201:]]
    own = documents([(50, " ".join(text)), (40, " ".join(edited)), (60, " ".join(text[::-1]))])
    rows = simhash.near_duplicates(odd_documents.unionByName(own)).collect()
    assert len(rows) == odd_documents.count() + 3
    component = {r.doc_id: r.component_id for r in rows}
    assert component[50] == component[40] == 40 and component[60] == 60
    assert component[2] == component[3] == component[4] == 2
    assert {r.component_id for r in rows if r.doc_id is None} == {1, 2}
    assert all(any(r.kept for r in rows if r.component_id == c) for c in set(component.values()))
    assert simhash.near_duplicates(documents([])).count() == 0
