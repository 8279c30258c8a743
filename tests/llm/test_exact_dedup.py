from collections import Counter
from hashlib import sha256

from framekit.llm.exact_dedup import DOCUMENT_COPIES_SQL, document_copies, exact_duplicates
from tests.compare import assert_same


def test_same_as_sql(spark, data_dir):
    assert_same(document_copies(spark, f"{data_dir}/sf0.001"), f"{data_dir}/sf0.001", DOCUMENT_COPIES_SQL)


def test_odd_rows(documents, odd_documents):
    texts = Counter(r.text or "" for r in odd_documents.collect())
    rows = exact_duplicates(odd_documents).collect()
    assert len(rows) == sum(texts.values())
    assert Counter(r.text_sha256 for r in rows if r.kept) == Counter(sha256(t.encode()).hexdigest() for t in texts)
    by_text = {sha256(t.encode()).hexdigest(): n for t, n in texts.items()}
    assert all(by_text[r.text_sha256] == r.group_size for r in rows)
    assert {r.keep_id for r in rows if r.doc_id == 1} == {1}
    assert exact_duplicates(documents([])).count() == 0
