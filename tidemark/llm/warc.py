"""WARC archives in which equal payloads are stored once.

Pages become WARC 1.1 records, each a gzip member of its own in files of bounded
size. Of records with equal payloads of at least ``SHORTEST_REVISIT`` bytes, the
one with the largest page_id is written whole, as a response; all others are
revisit records, which name that response and hold no payload. Reading resolves
revisits by joining them to their responses on the payload's digest, so archives
can be read, merged and written again with fresh headers:
``write_archives(resolve_revisits(read_archives(...)), folder)``.

NULL html is an empty payload. Rows that share the largest page_id of a payload
are all responses. A row without a page_id is stored with an empty one; it is a
response unless an equal payload has a page_id. Control characters and spaces in
a url are percent-encoded, a NULL url leaves the header out. Only page_id, url
and html are read, so other columns may have any name. An empty table gives an
empty manifest and no files.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.fs as fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import text_slices
from tidemark.session import materialize

SHORTEST_REVISIT = 1000
#: Payload bytes after which a task starts its next file.
ARCHIVE_BYTES = 256 << 20
#: A common payload is dealt out over this many join keys.
SALTS = 32
MANIFEST = "file string, n_records long"
RECORDS = "page_id long, url string, record_type string, payload_digest string, refers_to long, payload_bytes long"

_UNSAFE = re.compile(r"[\x00-\x20\x7f]")
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _record(page_id: int | None, url: str | None, html: str | None, digest: str, original: int | None, date: str) -> bytes:
    """One record: a revisit of ``original``, or a response where that is None."""
    head = [f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: {_urn(page_id)}", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + _UNSAFE.sub(lambda c: f"%{ord(c[0]):02X}", url))
    head.append(f"WARC-Payload-Digest: sha1:{digest}")
    block = _HTTP
    if original is None:
        block += (html or "").encode()
    else:
        head += [f"WARC-Refers-To: {_urn(original)}", f"WARC-Profile: {_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.1", *head, "", ""]).encode() + block + b"\r\n\r\n"


def _join_by_digest(rows: DataFrame, found: DataFrame) -> DataFrame:
    """``rows`` with what ``found`` (one row per digest) says of their payload.

    ``found`` is repeated for every salt, so that the rows of one very common
    payload go to many tasks.
    """
    salted = found.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dealt = rows.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int"))
    return dealt.join(salted, ["payload_digest", "salt"], "left").drop("salt")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) under ``folder`` and return the manifest of the files.

    Each attempt of a task writes files of its own name and only those of
    finished tasks are listed, so a lost executor leaves no half-written archive
    in use.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha1(html.cast("binary")).alias("payload_digest"), F.octet_length(html).alias("size"))
    shared = rows.where(F.col("size") >= SHORTEST_REVISIT).groupBy("payload_digest").agg(F.count(F.lit(1)).alias("n"), F.max("page_id").alias("original"))
    resolved = _join_by_digest(rows, shared.where("n > 1").drop("n"))
    revisited = F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original")).alias("original")
    records = resolved.select("page_id", "url", F.when(revisited.isNull(), F.col("html")).alias("html"), "payload_digest", revisited)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        store = out = name = None
        held = n_records = 0
        for batch in text_slices(batches, "html"):
            for page_id, url, page, digest, original in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if out is None:
                    name = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz"
                    store, path = _open(name)
                    store.create_dir(path.rpartition("/")[0], recursive=True)
                    out = store.open_output_stream(path, compression=None)
                record = _record(page_id, url, page, digest, original, date)
                out.write(gzip.compress(record, 5, mtime=0))
                held, n_records = held + len(record), n_records + 1
                if held >= ARCHIVE_BYTES:
                    out.close()
                    yield pa.RecordBatch.from_pydict({"file": [name], "n_records": [n_records]})
                    out, held, n_records = None, 0, 0
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "n_records": [n_records]})

    return materialize(records.mapInArrow(write, MANIFEST))


def _records(archive) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of each record of an open, unpacked archive."""
    while line := archive.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        head = {}
        while (line := archive.readline()) != b"\r\n":
            name, _, value = line.decode().partition(": ")
            head[name] = value.removesuffix("\r\n")
        size = int(head["Content-Length"])
        block = archive.read(size)
        if len(block) != size or archive.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {head['WARC-Record-ID']} is cut off")
        yield head, block.partition(b"\r\n\r\n")[2]


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_archives(manifest: DataFrame, with_html: bool = True) -> DataFrame:
    """Every record of the listed files, one file after the other in each task.

    ``html`` (left out on request) and ``payload_bytes`` are NULL for revisits;
    ``resolve_revisits`` fills them in. A response whose payload does not have
    the digest its header states raises, as does a file that is cut off.
    """
    names = ["page_id", "url", "record_type", "payload_digest", "refers_to", "payload_bytes", *(["html"] if with_html else [])]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch["file"].to_pylist():
                store, path = _open(file)
                with store.open_input_stream(path, compression=None) as packed, gzip.open(packed, "rb") as archive:
                    rows, held = [], 0
                    for head, payload in _records(archive):
                        digest, kind = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"]
                        whole = kind == "response"
                        if whole and hashlib.sha1(payload).hexdigest() != digest:
                            raise ValueError(f"the payload of {head['WARC-Record-ID']} does not match its digest")
                        row = [_page(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), kind, digest, _page(head.get("WARC-Refers-To")), len(payload) if whole else None]
                        rows.append([*row, payload.decode() if whole else None] if with_html else row)
                        held += len(payload)
                        if held > 4 << 20 or len(rows) >= 10_000:
                            yield _batch(rows)
                            rows, held = [], 0
                    if rows:
                        yield _batch(rows)

    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def _batch(rows: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types)], names=names)

    spread = manifest.repartition(manifest.sparkSession.sparkContext.defaultParallelism, "file")
    return spread.mapInArrow(read, RECORDS + (", html string" if with_html else ""))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """The records with every revisit's payload (and its size) taken from the response it repeats."""
    responses = records.where("record_type = 'response'")
    content = ["payload_bytes", *(["html"] if "html" in records.columns else [])]
    revisits = records.where("record_type = 'revisit'").drop(*content)
    repeated = responses.where(F.col("payload_bytes") >= SHORTEST_REVISIT).join(revisits.select("payload_digest").distinct(), "payload_digest", "left_semi")
    originals = repeated.groupBy("payload_digest").agg(*[F.any_value(c).alias(c) for c in content])
    return responses.unionByName(_join_by_digest(revisits, originals))
