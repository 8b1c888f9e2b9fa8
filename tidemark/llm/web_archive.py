"""Web pages as WARC archives with a two-level capture index.

``write_archive`` makes this folder:

* ``warc/*.warc.gz``: a record for each page, each a gzip member of its own. Of
  pages with equal payloads, the one with the smallest id is a response record,
  the others are revisits that refer to it and repeat no payload.
* ``copies``: payloads that several pages have, with the smallest of their ids
  (Parquet).
* ``captures``: where each record lies (Parquet), as the writing tasks report it.
  Files of tasks that were lost or repeated are in no report, so nothing reads them.
* ``index/*.idx``: the captures sorted by key, in compressed blocks, with a
  directory of each block's first key at the end of a file.
* ``parts``: the first key of each index file (Parquet).

A key is the URL with its host reversed (``org,example,www)/path``), so captures of
a site are neighbours, and the page's id. A lookup finds the index file and then
the block by binary search, and reads only that block and the records.

Paths can be in any store that both Spark and Arrow reach (local or shared disk,
HDFS, S3, GCS).
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import lru_cache
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Index entries in a compressed block.
BLOCK_ENTRIES = 3000
CAPTURE = "key string, page_id long, file string, offset long, length long"
FIELDS = ["key", "page_id", "file", "offset", "length"]


def capture_key(url: str) -> Column:
    """The URL without scheme, user and port, and with its host reversed."""
    parts = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)(?::\d*)?(.*)$"
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(url, parts, 1)), r"\.")), ",")
    return F.coalesce(F.concat(host, F.lit(")"), F.regexp_extract(url, parts, 2)), F.lit(""))


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a path as Spark writes it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def _order(key: str, page_id: int | None) -> tuple[str, bool, int]:
    """Sorts as Spark does: by code points, then by id with null first."""
    return key, page_id is not None, page_id or 0


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, is_revisit: bool, date: str) -> bytes:
    """A compressed WARC record: a whole response, or the headers of one that repeats another."""
    name = lambda number: f"<urn:page:{'' if number is None else number}>"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = name(refers_to)
    else:
        block += payload
    headers["Content-Length"] = str(len(block))
    lines = "".join(f"{key}: {value}\r\n" for key, value in headers.items())
    pack = zlib.compressobj(wbits=31)
    return pack.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + pack.flush()


def parse_record(data: bytes) -> dict:
    """Page id, record type, id referred to, payload (None for revisits), and its size and digest."""
    raw = zlib.decompress(data, wbits=31)
    head, rest = raw.split(b"\r\n\r\n", 1)
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = rest[: int(headers["Content-Length"])].split(b"\r\n\r\n", 1)
    size = int(next(line for line in http.split(b"\r\n") if line.startswith(b"Content-Length:")).split(b":")[1])
    number = lambda name: int(text) if (text := headers.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    is_revisit = headers["WARC-Type"] == "revisit"
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if not is_revisit and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} differs from its digest")
    return {
        "page_id": number("WARC-Record-ID"),
        "record_type": headers["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload": None if is_revisit else payload.decode(),
        "payload_bytes": size,
        "payload_digest": digest,
    }


def _write_records(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        file, at = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{file}", compression=None) as out:
            for batch in batches:
                found = []
                for row in batch.to_pylist():
                    is_revisit = row["copies"] is not None and row["page_id"] != row["first_id"]
                    data = record(row["page_id"], row["url"], (row["html"] or "").encode(), row["first_id"], is_revisit, date)
                    out.write(data)
                    found.append((row["key"], row["page_id"], file, at, len(data)))
                    at += len(data)
                yield _captures(found)

    return write


def _captures(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [()] * 5, kinds)], names=FIELDS)


def _write_index(folder: str, block_entries: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        file, directory, waiting, at = f"{uuid.uuid4().hex}.idx", [], [], 0
        with store.open_output_stream(f"{root}/{file}", compression=None) as out:

            def put(entries: list) -> int:
                data = zlib.compress(json.dumps(entries).encode())
                directory.append((*entries[0][:2], at, len(data)))
                out.write(data)
                return at + len(data)

            for batch in batches:
                waiting += zip(*(column.to_pylist() for column in batch.columns))
                while len(waiting) >= block_entries:
                    at = put(waiting[:block_entries])
                    waiting = waiting[block_entries:]
            if waiting:
                at = put(waiting)
            data = zlib.compress(json.dumps(directory).encode())
            out.write(data + len(data).to_bytes(8, "big"))
        if directory:
            first = [pa.array([value], kind) for value, kind in zip((*directory[0][:2], file), (pa.string(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays(first, names=["key", "page_id", "file"])

    return write


def write_archive(pages: DataFrame, path: str, block_entries: int = BLOCK_ENTRIES, date: str | None = None) -> None:
    """Write pages (page_id, url, html) as WARC files with their index to a new folder.

    A null html is an empty payload, a null url an empty key. Rows that repeat the
    smallest id of their payload are responses as well.
    """
    spark = pages.sparkSession
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    digest = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    hashed = pages.select(F.col("page_id").cast("long"), "url", capture_key("url").alias("key"), "html", digest.alias("digest"))
    copies = hashed.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1")
    # As a written table, its size is known: if it is small, no html is shuffled to find copies.
    copies.write.parquet(f"{path}/copies")
    records = hashed.join(spark.read.parquet(f"{path}/copies"), "digest", "left").select("page_id", "url", "key", "html", "first_id", "copies")
    records.mapInArrow(_write_records(f"{path}/warc", date), CAPTURE).write.parquet(f"{path}/captures")
    (
        spark.read.parquet(f"{path}/captures")
        .repartitionByRange("key", "page_id")
        .sortWithinPartitions("key", "page_id")
        .select(*FIELDS)
        .mapInArrow(_write_index(f"{path}/index", block_entries), "key string, page_id long, file string")
        .write.parquet(f"{path}/parts")
    )


class IndexFile:
    """An index file: its directory, and blocks read when they are needed."""

    def __init__(self, path: str) -> None:
        store, place = _store(path)
        self._file = store.open_input_file(place)
        size = self._file.size()
        length = int.from_bytes(self._file.read_at(8, size - 8), "big")
        self._directory = json.loads(zlib.decompress(self._file.read_at(length, size - 8 - length)))
        self._firsts = [_order(*entry[:2]) for entry in self._directory]
        self._block = lru_cache(4)(self._read_block)

    def _read_block(self, number: int) -> tuple[list[tuple], list[list]]:
        _, _, at, length = self._directory[number]
        entries = json.loads(zlib.decompress(self._file.read_at(length, at)))
        return [_order(*entry[:2]) for entry in entries], entries

    def find(self, key: str, page_id: int | None) -> Iterator[list]:
        """All captures with that key and id; equal ones can run over several blocks."""
        wanted = _order(key, page_id)
        for number in range(max(0, bisect_left(self._firsts, wanted) - 1), bisect_right(self._firsts, wanted)):
            keys, entries = self._block(number)
            yield from entries[bisect_left(keys, wanted) : bisect_right(keys, wanted)]


def find_captures(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """Where the records of the given pages (url, page_id) lie.

    Only the first key of each index file is sent to the tasks. They get the
    wanted keys in order, so a block is read about once.
    """
    parts = sorted((_order(key, page_id), file) for key, page_id, file in spark.read.parquet(f"{path}/parts").collect())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts = [first for first, _ in parts]
        open_file = lru_cache(2)(lambda number: IndexFile(f"{path}/index/{parts[number][1]}"))
        for batch in batches:
            found = []
            for key, page_id in zip(batch.column("key").to_pylist(), batch.column("page_id").to_pylist()):
                number = bisect_right(firsts, _order(key, page_id)) - 1
                if number >= 0:
                    found += open_file(number).find(key, page_id)
            yield _captures(found)

    keys = wanted.select(capture_key("url").alias("key"), F.col("page_id").cast("long")).distinct()
    return keys.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id").mapInArrow(find, CAPTURE)


def read_records(captures: DataFrame, path: str) -> DataFrame:
    """Read the records of captures, each with one range read, in the order of the files.

    Returns page_id, record_type, refers_to, payload (null for revisits),
    payload_bytes and payload_digest. A payload that differs from its digest is an
    error.
    """
    schema = "page_id long, record_type string, refers_to long, payload string, payload_bytes long, payload_digest string"
    kinds = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            rows = []
            for entry in batch.to_pylist():
                if entry["file"] != name:
                    name = entry["file"]
                    store, place = _store(f"{path}/warc/{name}")
                    file = store.open_input_file(place)
                rows.append(parse_record(file.read_at(entry["length"], entry["offset"])))
            yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    return captures.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read, schema)


def archive_listing(pages: DataFrame, path: str) -> DataFrame:
    """Write all pages to an archive in ``path``, look every page up in its index,
    and list what the records hold."""
    write_archive(pages, path)
    captures = find_captures(pages.sparkSession, path, pages)
    return read_records(captures, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
