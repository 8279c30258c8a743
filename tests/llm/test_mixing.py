import pytest

from framekit.llm.mixing import capped_targets, mixed, sainte_lague


def test_quotas_equal_one_seat_at_a_time():
    for targets, seats in (([5.0, 3.0, 1.0], 20), ([1.0, 0.0, 7.5, 7.5], 101), ([0.2], 3)):
        plain = [0] * len(targets)
        for _ in range(seats):
            i = max(range(len(targets)), key=lambda i: (targets[i] / (2 * plain[i] + 1), -i))
            plain[i] += 1
        assert sainte_lague(targets, seats) == plain


def test_targets_above_the_cap_are_shared_again():
    assert capped_targets([10, 100, 200], [1, 1, 1], 3) == pytest.approx([30, 140, 140])
    assert capped_targets([0, 0], [1, 2], 3) == [0, 0]


def test_sources_come_near_their_targets(documents):
    rows = [(i, "word " * (i % 90 + 1), "en", "abc"[min(i % 7, 2)]) for i in range(2000)]
    taken = mixed(documents(rows), (1, 2, 3), block_words=64).collect()
    assert len(taken) == len(rows) and all(0 <= r.taken <= 3 * r.size for r in taken)
    for target in {r.target for r in taken}:
        assert sum(r.taken for r in taken if r.target == target) == pytest.approx(target, abs=64)
    assert taken and sorted(taken) == sorted(mixed(documents(rows), (1, 2, 3), block_words=64).collect())


def test_odd_rows(documents, odd_documents):
    rows = mixed(odd_documents, (1, 2, 3)).collect()
    assert len(rows) == odd_documents.count()
    assert all(r.taken <= 3 * r.size for r in rows)
    assert {r.size for r in rows if r.doc_id in (2, 3, 4)} == {0}
    assert mixed(documents([]), (1, 2, 3)).count() == 0


def test_small_sources_and_tables_are_not_left_out(documents):
    rows = [(0, "word " * 40, "en", "a")] + [(i, "word " * 100, "en", "b") for i in range(1, 60)]
    taken = {r.doc_id: r.taken for r in mixed(documents(rows), (1, 1)).collect()}
    assert taken[0] == 120 and sum(taken.values()) == pytest.approx(5940, abs=120)
    assert sum(r.taken for r in mixed(documents(rows[:1]), (1,)).collect()) == 40
