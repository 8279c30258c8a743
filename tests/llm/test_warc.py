import base64
from collections import Counter, defaultdict
from hashlib import sha1

import pytest
import zstandard

from framekit.llm import warc


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(i, f"http://a.example/{i}", f"<p>{i % 40}</p>" * (i % 7)) for i in range(300)]
    rows += [(5, "http://a.example/5", "<p>5</p>" * 5)] * 2 + [(400, None, "é🙂" * 700_000), (401, "http://x/\r\nA: b", "\r\n\r\nWARC/1.1\r\n"), (None, "u", None), (None, None, "only")]
    return spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, copy string")


def digest(html):
    return base64.b32encode(sha1((html or "").encode()).digest()).decode()


def test_archives_return_every_page(spark, pages, tmp_path):
    rows, groups = pages.collect(), defaultdict(list)
    for r in rows:
        groups[digest(r.html)].append(r.page_id)
    keep = {d: max((i for i in ids if i is not None), default=None) for d, ids in groups.items()}
    index = warc.write_archives(pages, str(tmp_path / "archives"))
    found = warc.read_archives(index).collect()
    assert Counter((r.page_id, r.payload_digest, r.payload_bytes) for r in found) == Counter(
        (r.page_id, digest(r.html), len((r.html or "").encode())) for r in rows
    )
    assert Counter(r.payload_digest for r in found if r.record_type == "response") == Counter(list(keep))
    assert all(r.refers_to == (keep[r.payload_digest] if r.record_type == "revisit" else None) for r in found)
    assert all(r.page_id == keep[r.payload_digest] for r in found if r.record_type == "response")


def test_one_record_is_read_from_its_frame(pages, tmp_path):
    index = warc.write_archives(pages, str(tmp_path / "archives"))
    place = next(r for r in index.collect() if r.record_id.startswith("urn:page:400:"))
    assert warc.payload_of(place).decode() == "é🙂" * 700_000


def test_bundles_are_plain_zstandard(pages, tmp_path):
    index = warc.write_archives(pages, str(tmp_path / "archives"))
    records = 0
    for path in {r.bundle for r in index.collect()}:
        with open(path, "rb") as file:
            text = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
        records += sum(1 for _ in warc.parsed_records(text))
    assert records == pages.count()


def test_no_pages(pages, tmp_path):
    assert warc.read_archives(warc.write_archives(pages.limit(0), str(tmp_path / "none"))).count() == 0
