"""Web archives (WARC 1.1) written and read back through an index.

Every task writes its records, each compressed on its own, to an archive file.
It returns an index row for each: file, offset, length, URL and digest.
Readers pick rows of the index.  Tasks then fetch the byte ranges of those
records in order, neighbouring ranges in one read.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.session import written

# A new file is begun after so many bytes.
FILE_BYTES = 1 << 30
# Ranges with a smaller gap are read together, up to about so many bytes.
GAP_BYTES, READ_BYTES = 256 << 10, 8 << 20
# Records within so many bytes of a file go to the same reading task.
STRETCH_BYTES = 64 << 20

_INDEX = pa.schema([("page_id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
                    ("url", pa.string()), ("digest", pa.string()), ("record_type", pa.string())])
_RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                      ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                      ("payload", pa.binary())])
INDEX_SCHEMA = ("page_id long, file string, offset long, length long, url string, digest string, "
                "record_type string")
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                 "payload_digest string, payload binary")

_PAGE = "urn:page:"


def _lines(first: str, fields: dict[str, str | None]) -> bytes:
    rows = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return ("\r\n".join(rows) + "\r\n\r\n").encode("utf-8")


def _record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
            date: str) -> bytes:
    """One record; a revisit has the HTTP header of its page but not the payload."""
    http = _lines("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload))})
    is_response = refers_to is None
    block = http + payload if is_response else http
    header = _lines("WARC/1.1", {
        "WARC-Type": "response" if is_response else "revisit",
        "WARC-Record-ID": f"<{_PAGE}{'' if page is None else page}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": None if is_response else f"<{_PAGE}{refers_to}>",
        "WARC-Profile": None if is_response
        else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block))})
    return header + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])


def _parse(record: bytes) -> dict:
    """A record's row, checked against its own digest and lengths."""
    head, rest = record.split(b"\r\n\r\n", 1)
    warc = _fields(head)
    http, payload = rest[:int(warc["Content-Length"])].split(b"\r\n\r\n", 1)
    digest, is_response = warc["WARC-Payload-Digest"].removeprefix("sha256:"), warc["WARC-Type"] == "response"
    size = int(_fields(http)["Content-Length"])
    if is_response and (size != len(payload) or digest != hashlib.sha256(payload).hexdigest()):
        raise ValueError(f"damaged record {warc['WARC-Record-ID']}")

    def page(field: str) -> int | None:
        number = warc.get(field, "").strip("<>").removeprefix(_PAGE)
        return int(number) if number else None

    return {"page_id": page("WARC-Record-ID"), "record_type": warc["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "payload_bytes": size, "payload_digest": digest,
            "payload": payload if is_response else None}


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    store, root = fs.FileSystem.from_uri(folder)
    out, name, offset = None, "", 0
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            if out is None:
                # A task that runs again writes files of its own; only those of the index count.
                name, offset = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz", 0
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(f"{root}/{name}", compression=None)
            data = gzip.compress(_record(row["page_id"], row["url"], row["payload"], row["digest"],
                                         row["refers_to"], date), 5, mtime=0)
            out.write(data)
            rows.append({"page_id": row["page_id"], "file": name, "offset": offset, "length": len(data),
                         "url": row["url"], "digest": row["digest"],
                         "record_type": "response" if row["refers_to"] is None else "revisit"})
            offset += len(data)
            if offset >= FILE_BYTES:
                out.close()
                out = None
        yield pa.RecordBatch.from_pylist(rows, _INDEX)
    if out is not None:
        out.close()


def write_archives(pages: DataFrame, folder: str, least_revisit: int = 100, id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a record for each page to WARC files in ``folder`` and return their index.

    ``folder`` is a URI or an absolute path that all executors reach.  Of
    pages with equal content of at least ``least_revisit`` bytes, only the one
    with the smallest id is stored in full; the others refer to it.  Null content counts as
    empty, pages without an id are stored in full, and so is a repeated
    row of the smallest id.  An empty table writes no file.  Other columns are ignored.
    """
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    # Copies are found among digests, so pages themselves need not meet.
    marks = written(pages.sparkSession, rows.where(F.octet_length("payload") >= least_revisit).select(
        "page_id", "digest"), "archive-digests")
    firsts = marks.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("_n")).where(
        "_n > 1").drop("_n")
    revisits = marks.join(firsts, "digest").where("page_id != refers_to").distinct()
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    uri = folder if ":" in folder else f"file://{folder}"
    return written(pages.sparkSession, rows.join(revisits, ["page_id", "digest"], "left").select(
        "page_id", "url", "payload", "digest", "refers_to").mapInArrow(
        lambda b: _write(b, uri, date), INDEX_SCHEMA), "archive-index")


def _reads(rows: Iterator[dict]) -> Iterator[list[dict]]:
    """Index rows, sorted by file and offset, in groups that one read fetches."""
    group: list[dict] = []
    for row in rows:
        if group and (row["file"] != group[-1]["file"]
                      or row["offset"] > group[-1]["offset"] + group[-1]["length"] + GAP_BYTES
                      or row["offset"] + row["length"] > group[0]["offset"] + READ_BYTES):
            yield group
            group = []
        group.append(row)
    if group:
        yield group


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, root = fs.FileSystem.from_uri(folder)
    name, source = None, None
    for group in _reads(row for batch in batches for row in batch.to_pylist()):
        if group[0]["file"] != name:
            name = group[0]["file"]
            source = store.open_input_file(f"{root}/{name}")
        start = group[0]["offset"]
        data = memoryview(source.read_at(max(r["offset"] + r["length"] for r in group) - start, start))
        yield pa.RecordBatch.from_pylist(
            [{**_parse(gzip.decompress(data[r["offset"] - start:][:r["length"]])), "url": r["url"]} for r in group],
            _RECORDS)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists: page_id, url, record_type, refers_to, payload_bytes,
    payload_digest and payload.

    Pass any selection of index rows; nothing else is read from the archives
    but gaps between neighbouring records.  Size and digest of a revisit are
    those of the full page, its payload is null.  A damaged record is an error.
    """
    uri = folder if ":" in folder else f"file://{folder}"
    stretch = F.floor(F.col("offset") / STRETCH_BYTES)
    return (index.select("file", "offset", "length", "url").repartition("file", stretch)
            .sortWithinPartitions("file", "offset").mapInArrow(lambda b: _read(b, uri), RECORD_SCHEMA))
