import random
from bisect import bisect_right

from framekit.llm.sharding import minimax_cuts, sharded_rows, with_shard


def smallest_capacity(sizes, shards):
    """Plain search: try every capacity from 0 upwards."""
    for capacity in range(sum(sizes) + 1):
        used, left = 0, 0
        for size in sizes:
            if size > left:
                used, left = used + 1, capacity
            left = max(0, left - size)
        if used <= shards:
            return capacity


def test_capacity_equals_plain_search(spark):
    rng = random.Random(5)
    for shards, largest in ((3, 9), (7, 40), (5, 400)):
        hashes = sorted(rng.randrange(-(2**63), 2**63) for _ in range(60))
        # Some hashes share all but their last bits, so that coarse sums hold several groups.
        hashes = sorted({*hashes, *(hashes[7] + i for i in range(1, 20))})
        sizes = [rng.randint(1, largest if i % 9 else 9) for i in range(len(hashes))]
        groups = spark.createDataFrame(list(zip(hashes, sizes)), "text_hash long, size long")
        capacity, cuts = minimax_cuts(groups, shards)
        assert capacity == smallest_capacity(sizes, shards)
        assert len(cuts) < shards and cuts == sorted(cuts)
        filled = [[size for h, size in zip(hashes, sizes) if bisect_right(cuts, h) == i] for i in range(shards)]
        assert all(len(shard) == 1 or sum(shard) <= capacity for shard in filled)


def test_one_huge_group_leaves_the_others_balanced(documents):
    rows = [(i, f"text number {i}") for i in range(600)] + [(1000 + i, "the same text") for i in range(300)]
    sizes = {}
    for r in sharded_rows(documents(rows), 8).collect():
        sizes.setdefault(r.shard, []).append(r)
    assert sorted(sizes) == list(range(8))
    for shard in sizes.values():
        assert sorted(r.slot for r in shard) == list(range(len(shard)))
    totals = sorted(sum(r.size for r in shard) for shard in sizes.values())
    # What stands before the huge group may be less than a full shard.
    assert totals[-2] < 1.2 * totals[1]


def test_odd_rows(documents, odd_documents):
    rows = sharded_rows(odd_documents, 4).collect()
    assert len(rows) == odd_documents.count()
    assert {r.size for r in rows if r.doc_id == 2} == {8}
    assert len({r.shard for r in rows if r.size == 21}) == 1
    assert sharded_rows(documents([]), 4).count() == 0
    assert with_shard(odd_documents, 4).columns.count("shard") == 1
