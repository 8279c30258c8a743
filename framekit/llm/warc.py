"""WARC archives as seekable Zstandard bundles.

Every page becomes one WARC record.  Records are grouped into frames of about
a megabyte that are compressed on their own, and each bundle ends in a seek
table of its frames (the seekable Zstandard format: a skippable frame that
plain decompressors pass over).  An index maps every record to its bundle, its
frame and its offset inside the frame, so one record is read by fetching one frame.

Of pages with the same payload one is stored as a response; the others are
revisit records that refer to it and carry only the HTTP header.
"""

from __future__ import annotations

import base64
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from framekit.sources.tables import new_work_dir, read_table, stored

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20

#: Numbers of the seekable format: skippable frame, and the last four bytes of a bundle.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_SCHEMA = "record_id string, bundle string, frame int, frame_start long, offset long, length long"
PAGE_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path) if "://" in path or path.startswith("file:") else f"file://{path}")


def record_id(page: str | int | None, sha1: str, copy: int) -> str:
    """URI of a record; it names the page, its payload and, for repeated rows, which of them it is."""
    return f"urn:page:{'' if page is None else page}:{sha1}:{copy}"


def warc_record(row: dict, date: str) -> bytes:
    """One record with its HTTP header; a revisit has no payload after it."""
    payload, response = (row["payload"] or "").encode(), row["keep_copy"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if response else http
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if response else 'revisit'}",
        f"WARC-Record-ID: <{record_id(row['page_id'], row['sha1'], row['copy'])}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(row['sha1'])).decode()}",
    ]
    if row["url"] is not None:
        head.append(f"WARC-Target-URI: {quote(row['url'], safe='!#$%&()*+,/:;=?@[]~' + chr(39))}")
    if not response:
        head += [f"WARC-Refers-To: <{record_id(row['keep_id'], row['sha1'], 1)}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class Bundle:
    """A file of independent frames that is being written."""

    def __init__(self, folder: str):
        # Each attempt of a task writes files of its own; only those in the index count.
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        system, name = _open(self.path)
        system.create_dir(name.rpartition("/")[0], recursive=True)
        self.file, self.start = system.open_output_stream(name, compression=None), 0
        self.frames: list[tuple[int, int]] = []
        self.records: list[bytes] = []
        self.ids: list[str] = []
        self.waiting = 0

    def add(self, name: str, record: bytes) -> list[tuple]:
        self.ids.append(name)
        self.records.append(record)
        self.waiting += len(record)
        return self.end_frame() if self.waiting >= FRAME_BYTES else []

    def end_frame(self) -> list[tuple]:
        """Write the open frame; index rows of its records."""
        if not self.records:
            return []
        frame = zstandard.ZstdCompressor(level=3).compress(b"".join(self.records))
        rows, offset = [], 0
        for name, record in zip(self.ids, self.records):
            rows.append((name, self.path, len(self.frames), self.start, offset, len(record)))
            offset += len(record)
        self.file.write(frame)
        self.frames.append((len(frame), offset))
        self.start += len(frame)
        self.records, self.ids, self.waiting = [], [], 0
        return rows

    def close(self) -> list[tuple]:
        rows = self.end_frame()
        entries = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC)
        self.file.write(struct.pack("<II", SKIPPABLE_MAGIC, len(entries) + len(footer)) + entries + footer)
        self.file.close()
        return rows


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["record_id", "bundle", "frame", "frame_start", "offset", "length"]
    types = [pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def with_copies(df: DataFrame, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """Each page with its payload's SHA-1 and the page that stores this payload.

    The groups are found on ids and digests alone.  Pages then meet their
    group's answer by id and digest together, so a payload shared by very many
    pages does not meet in one task.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    pages = df.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), html.alias("payload"),
        F.sha1(html).alias("sha1"),
    ).withColumn("key", F.concat_ws(":", "sha1", "page_id"))
    narrow = stored(pages.select("page_id", "sha1", "key").distinct(), "warc-digests")
    keepers = narrow.groupBy("sha1").agg(F.max("page_id").alias("keep_id"))
    answers = narrow.join(keepers, "sha1").select("key", "keep_id")
    copy = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return pages.join(answers, "key").withColumn("copy", copy).withColumn(
        "keep_copy", F.col("page_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)
    )


def write_archives(
    df: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one WARC record per row below ``folder``; returns the index of the records.

    Of rows with equal payloads the one with the largest id is stored in full;
    NULL ids come last, and of rows repeating that id one is.  A NULL payload
    counts as empty, a NULL address is left out.  ``folder`` is one that all
    executors reach.  ``date`` stands in every record, as pages carry no time of their own.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                bundle = bundle or Bundle(folder)
                rows += bundle.add(record_id(row["page_id"], row["sha1"], row["copy"]), warc_record(row, date))
                if bundle.start >= BUNDLE_BYTES:
                    rows += bundle.close()
                    bundle = None
            yield _batch(rows)
        if bundle:
            yield _batch(bundle.close())

    return stored(with_copies(df, id_col, url_col, html_col).mapInArrow(write, INDEX_SCHEMA), "warc-index")


def seek_table(path: str) -> list[tuple[int, int]]:
    """Start and compressed size of every frame, from the end of the bundle."""
    system, name = _open(path)
    with system.open_input_file(name) as file:
        file.seek(file.size() - 9)
        count, _, magic = struct.unpack("<IBI", file.read(9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"no seek table at the end of {path}")
        file.seek(file.size() - 9 - 8 * count)
        frames, start = [], 0
        for size, _ in struct.iter_unpack("<II", file.read(8 * count)):
            frames.append((start, size))
            start += size
        return frames


def read_frame(path: str, start: int, size: int) -> bytes:
    system, name = _open(path)
    with system.open_input_file(name) as file:
        file.seek(start)
        return zstandard.ZstdDecompressor().decompressobj().decompress(file.read(size))


def parsed_records(frame: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of a frame."""
    at = 0
    while at < len(frame):
        end = frame.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in frame[at:end].decode().split("\r\n")[1:])
        length = int(head["Content-Length"])
        yield head, frame[end + 4 : end + 4 + length]
        at = end + 4 + length + 4


def _page(uri: str) -> int | None:
    page = uri.split(":")[2]
    return int(page) if page else None


def read_archives(bundles: DataFrame) -> DataFrame:
    """What the records of the given bundles say about their pages.

    ``bundles`` has a column ``bundle``.  Frames are found by the seek tables
    and dealt over all tasks.  Returns ``page_id, payload_bytes,
    payload_digest, record_type, refers_to``; size and digest are those of the
    full payload, also for revisit records.
    """

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                starts, sizes = zip(*seek_table(path))
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(starts)), pa.array(starts), pa.array(sizes)], ["bundle", "start", "size"])

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in batch.to_pylist():
                found = []
                for head, block in parsed_records(read_frame(place["bundle"], place["start"], place["size"])):
                    http = block[: block.index(b"\r\n\r\n")].decode()
                    refers = head.get("WARC-Refers-To")
                    found.append({
                        "page_id": _page(head["WARC-Record-ID"]),
                        "payload_bytes": int(re.search(r"Content-Length: (\d+)", http)[1]),
                        "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:"),
                        "record_type": head["WARC-Type"],
                        "refers_to": _page(refers) if refers else None,
                    })
                yield pa.RecordBatch.from_pylist(found, pa.schema([
                    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("record_type", pa.string()), ("refers_to", pa.int64()),
                ]))

    places = bundles.select("bundle").distinct().mapInArrow(frames, "bundle string, start long, size long")
    tasks = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return places.repartition(tasks, "bundle", "start").mapInArrow(pages, PAGE_SCHEMA)


def payload_of(place: Row) -> bytes:
    """The payload of one record, given its index row; reads a single frame."""
    size = dict(seek_table(place["bundle"]))[place["frame_start"]]
    frame = read_frame(place["bundle"], place["frame_start"], size)
    [(_, block)] = parsed_records(frame[place["offset"] : place["offset"] + place["length"]])
    return block[block.index(b"\r\n\r\n") + 4 :]


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all web pages and read back what the archives hold."""
    pages = read_table(spark, root, "pages", ["page_id", "url", "html"])
    return read_archives(write_archives(pages, new_work_dir(spark, "warc")))
