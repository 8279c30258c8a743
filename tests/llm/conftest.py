import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size long, shard int"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents from (doc_id, text) or (doc_id, text, lang, source) rows.

    ``size`` and ``shard`` are columns whose names clash with those that operators add.
    """

    def make(rows):
        return spark.createDataFrame(
            [(*row, None, None)[:4] + (len(row[1] or ""), -1, None) for row in rows], DOCUMENTS
        )

    return make


@pytest.fixture(scope="session")
def odd_documents(documents):
    """NULLs in every column, empty and very long texts, repeated rows and repeated ids."""
    return documents([
        (1, "one two three", "en", "a"), (1, "one two three", "en", "a"), (1, "another text", "en", None),
        (2, None, None, None), (3, "", "en", "b"), (4, " \n\t", "en", "b"), (None, "one two three", "de", "b"),
        (None, None, None, None), (5, "word " * 30_000, "en", "a"), (6, "É é ß 漢字 🙂", "fr", "ü"), (7, "x" * 50_000, "en", "a"),
    ])
