"""WARC archives with an index of byte ranges.

Writing produces an index first: offset, length, URL and payload digest of every
record.  Reading starts from selected index rows, sorts them by position and
coalesces neighbouring ranges into few large reads.
"""

from __future__ import annotations

import base64
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Payloads shorter than this are stored again rather than referred to.
MIN_REVISIT_BYTES = 1000
# Ranges at most this far apart are read together, up to the given size.
READ_GAP = 64 << 10
READ_AT_ONCE = 8 << 20
# Gzip level of the records: most of the saving at a third of the usual level's time.
COMPRESSION = 3
# Archive bytes that one task reads.
READ_PER_TASK = 16 << 20

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"

_INDEX = "page_id long, url string, payload_digest string, record_type string, file string, offset long, length long"
_RECORDS = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def record_id(archive: str, page_id: int | None) -> str:
    """The id of a page's record; the same page has the same id wherever it is named."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}/{page_id}')}>"


def build_record(archive: str, date: str, page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record as a gzip member; a record that refers to another carries no payload."""
    revisit = refers_to is not None
    block = _HTTP_HEAD.format(len(payload)).encode() + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(archive, page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\s\x00-\x1f]", lambda found: quote(found[0]), url or "about:blank"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if page_id is not None:
        fields["Page-ID"] = page_id
    if revisit:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_id(archive, refers_to), "Refers-To-Page-ID": refers_to}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    packer = zlib.compressobj(COMPRESSION, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def parse_record(member: bytes) -> dict[str, object]:
    """The page, kind, payload size, digest and payload of a record; a revisit's payload is None."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http_head, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    http_fields = dict(line.split(": ", 1) for line in http_head.decode().split("\r\n")[1:])
    number = lambda name: int(fields[name]) if name in fields else None
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": number("Page-ID"),
        "record_type": fields["WARC-Type"],
        "refers_to": number("Refers-To-Page-ID"),
        "payload_bytes": int(http_fields["Content-Length"]),
        "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
        "payload": None if revisit else payload,
    }


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page to WARC files in ``folder`` and return the index, itself stored there.

    Reads ``page_id``, ``url`` and ``html``.  Of pages with equal payloads of at
    least ``MIN_REVISIT_BYTES`` bytes the largest ``page_id`` is stored as a
    response and the others as revisits that refer to it; smaller payloads are
    always stored.  ``folder`` must be a new one that every executor can write to.

    A task writes one file under a name of its own and reports its records; only
    records of tasks that succeeded enter the index, so files left by lost
    executors are never read.

    * Null html is an empty payload; a null URL becomes ``about:blank``.
    * Rows that repeat the stored page are stored too; a null ``page_id`` is always stored.
    * An empty table gives an empty index; further columns are ignored.
    """
    archive = uuid.uuid4().hex
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col("page_id").cast("long"), "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")
    ).withColumn("payload_digest", F.sha1("payload"))
    sizeable = rows.where((F.octet_length("payload") >= MIN_REVISIT_BYTES) & F.col("page_id").isNotNull()).select("page_id", "payload_digest")
    stored = sizeable.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies"))
    revisits = (
        sizeable.join(stored.where("copies > 1"), "payload_digest")
        .where("page_id != refers_to")
        .select("page_id", "payload_digest", "refers_to")
        .distinct()
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        system.create_dir(path, recursive=True)
        offset = 0
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                offsets, lengths = [], []
                for row in batch.to_pylist():
                    record = build_record(archive, date, **row)
                    out.write(record)
                    offsets.append(offset)
                    lengths.append(len(record))
                    offset += len(record)
                kinds = ["response" if refers_to is None else "revisit" for refers_to in batch.column("refers_to").to_pylist()]
                yield pa.record_batch(
                    [
                        *(batch.column(column) for column in ("page_id", "url", "digest")),
                        pa.array(kinds, pa.string()),
                        pa.array([name] * len(kinds), pa.string()),
                        pa.array(offsets, pa.int64()),
                        pa.array(lengths, pa.int64()),
                    ],
                    ["page_id", "url", "payload_digest", "record_type", "file", "offset", "length"],
                )

    written = (
        rows.join(revisits, ["page_id", "payload_digest"], "left")
        .select("page_id", "url", "payload", F.col("payload_digest").alias("digest"), "refers_to")
        .mapInArrow(write, _INDEX)
    )
    written.write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(_INDEX).parquet(f"{folder}/index")


def _coalesced(rows: list[dict[str, object]]) -> Iterator[list[dict[str, object]]]:
    """Groups of sorted index rows whose ranges are read together."""
    group: list[dict[str, object]] = []
    for row in rows:
        if group:
            last = group[-1]
            end = last["offset"] + last["length"]
            near = row["file"] == last["file"] and row["offset"] - end <= READ_GAP
            if not near or row["offset"] + row["length"] - group[0]["offset"] > READ_AT_ONCE:
                yield group
                group = []
        group.append(row)
    if group:
        yield group


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that the rows of ``index`` select from the archives in ``folder``.

    Returns ``page_id``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` and ``payload``, which is null for revisits.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        schema = pa.schema(
            [
                ("page_id", pa.int64()),
                ("record_type", pa.string()),
                ("refers_to", pa.int64()),
                ("payload_bytes", pa.int64()),
                ("payload_digest", pa.string()),
                ("payload", pa.binary()),
            ]
        )
        for batch in batches:
            for group in _coalesced(batch.to_pylist()):
                first, last = group[0]["offset"], group[-1]["offset"] + group[-1]["length"]
                with system.open_input_file(f"{path}/{group[0]['file']}") as file:
                    data = file.read_at(last - first, first)
                members = (data[(at := row["offset"] - first) : at + row["length"]] for row in group)
                yield pa.RecordBatch.from_pylist([parse_record(member) for member in members], schema)

    # The index is tiny beside the archives, so its tasks are numbered by the bytes they will read.
    tasks = -(-(index.agg(F.sum("length")).first()[0] or 0) // READ_PER_TASK) or 1
    return (
        index.select("file", "offset", "length")
        .repartitionByRange(tasks, "file", "offset")
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read, _RECORDS)
    )
