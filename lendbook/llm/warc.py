"""WARC archives of web pages: a sharded writer and a reader.

Records are sorted by page id over all files.  The ids are cut into ranges that
depend on the pages alone, and each range is written as gzip members, one per
record, to files of about ``file_bytes`` compressed bytes, so a reader can start
at any record and the same pages always give the same files.  A page whose content another page already has
becomes a ``revisit`` record that refers to it.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendbook.llm.shared_files import commit, open_folder, spread_files
from lendbook.llm.stored import stored

_RANGES, _RANGE_PAGES = 32, 20_000  # fewest ranges of ids, and pages in one of a large archive
_CHOSEN = 20  # ids per range that the driver sees to cut them
_SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "part int, number int, temporary string, name string, records long, bytes long, sha256 string"


def record_id(page_id: int | None) -> str:
    """A UUID (version 8) that holds the 64-bit page id; the nil UUID for none."""
    if page_id is None:
        return f"<urn:uuid:{uuid.UUID(int=0)}>"
    n = page_id & (2**64 - 1)
    whole = (n >> 16) << 80 | 8 << 76 | (n >> 4 & 0xFFF) << 64 | 2 << 62 | n & 0xF
    return f"<urn:uuid:{uuid.UUID(int=whole)}>"


def page_of(record: str) -> int | None:
    """The page id in a record id."""
    whole = uuid.UUID(record.strip("<>").removeprefix("urn:uuid:")).int
    if not whole:
        return None
    n = (whole >> 80) << 16 | (whole >> 64 & 0xFFF) << 4 | whole & 0xF
    return n - 2**64 if n >= 2**63 else n


def _record(page_id: int | None, url: str | None, payload: bytes, original: int | None,
            revisit: bool, date: str) -> bytes:
    digest = hashlib.sha256(payload).hexdigest()
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: {record_id(page_id)}", f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
             f"WARC-Payload-Digest: sha256:{digest}",
             f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}"]
    if revisit:
        lines += [f"WARC-Refers-To: {record_id(original)}", f"WARC-Profile: {_SAME}"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _writer(folder: str, file_bytes: int, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, path = open_folder(folder)
        task = TaskContext.get()
        attempt = task.taskAttemptId()
        part, out, number, done = None, None, 0, []
        original, before = {}, None

        def close():
            out.close()
            done.append({"part": part, "number": number, "temporary": temporary,
                         "name": f"pages-{part:05d}-{number:05d}.warc.gz", "records": records,
                         "bytes": size, "sha256": digest.hexdigest()})

        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] != part:
                    if out is not None:
                        close()
                    part, out, number = row["part"], None, 0
                if row["first"] is not None:  # sorted before the page it speaks of
                    if (row["page_id"],) != before:
                        original, before = {}, (row["page_id"],)
                    original[row["digest"]] = row["first"]
                    continue
                if (row["page_id"],) != before:
                    original, before = {}, (row["page_id"],)
                payload = (row["html"] or "").encode()
                key = hashlib.sha256(payload).hexdigest() if original or len(payload) >= 100 else None
                first = original.get(key)
                record = gzip.compress(_record(row["page_id"], row["url"], payload, first,
                                               key in original, date), mtime=0)
                if len(payload) >= 100:  # a repeated row revisits its own page
                    original.setdefault(key, row["page_id"])
                if out is None:
                    temporary = f"_temporary/{part:05d}-{number:05d}-{attempt}"
                    out = storage.open_output_stream(f"{path}/{temporary}", compression=None)
                    records, size, digest = 0, 0, hashlib.sha256()
                out.write(record)
                digest.update(record)
                records, size = records + 1, size + len(record)
                if size >= file_bytes:
                    close()
                    out, number = None, number + 1
        if out is not None:
            close()
        yield pa.RecordBatch.from_pylist(done, pa.schema([
            ("part", pa.int32()), ("number", pa.int32()), ("temporary", pa.string()), ("name", pa.string()),
            ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())]))

    return run


def _ranges(pages: DataFrame) -> Bucketizer | None:
    """Ranges of page ids with about equally many pages, by the ids that a hash
    chooses: the same for the same pages, whatever tasks read them."""
    total = pages.count()
    ranges = max(_RANGES, total // _RANGE_PAGES)
    every = max(1, total // (ranges * _CHOSEN))
    chosen = pages.select("page_id").where(F.col("page_id").isNotNull() & (F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0)) \
        .distinct().toArrow().column(0).to_numpy()
    cuts = np.unique(np.sort(chosen)[np.arange(1, ranges) * len(chosen) // ranges].astype(float)) if len(chosen) else []
    return Bucketizer(splits=[-math.inf, *map(float, cuts), math.inf], inputCol="place", outputCol="range") if len(cuts) else None


def write_warc(pages: DataFrame, folder: str, file_bytes: int = 256 << 20,
               date: str = "2026-01-01T00:00:00Z", min_revisit_bytes: int = 100) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id, url, html``) to ``folder``.

    A null html is an empty payload.  Of pages with equal payloads of at least
    ``min_revisit_bytes`` bytes, the one with the smallest id is the response
    and the others revisit it; a row repeated under that same id revisits it
    too.  ``folder`` must be new.  Equal input gives equal files.  Returns the
    manifest, in file order, which is also stored beside the files.
    """
    if min_revisit_bytes < 100:
        raise ValueError("payloads under 100 bytes are always written in full")
    storage, path = open_folder(folder)
    storage.create_dir(f"{path}/_temporary", recursive=True)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    known = pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size")) \
        .where((F.col("size") >= min_revisit_bytes) & F.col("page_id").isNotNull())
    firsts = (known.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
              .where("first < last").select("digest", "first"))
    # What a page revisits travels to its task as a row sorted before it, so the
    # pages themselves are moved once.
    notes = known.join(firsts, "digest").where("page_id > first").select(
        "page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"),
        "digest", "first").distinct()
    rows = pages.select("page_id", "url", "html", F.lit(None).cast("string").alias("digest"),
                        F.lit(None).cast("long").alias("first")).unionByName(notes)
    ranges = _ranges(pages)
    rows = rows.withColumn("place", F.coalesce(F.col("page_id").cast("double"), F.lit(-math.inf)))
    rows = (ranges.transform(rows) if ranges else rows.withColumn("range", F.lit(0))).withColumn(
        "part", F.col("range").cast("int")).drop("place", "range")
    ranged = rows.repartitionByRange("part").sortWithinPartitions(
        "part", "page_id", F.col("first").isNull(), "url", "html")
    manifest = stored(ranged.mapInArrow(_writer(folder, file_bytes, date), _MANIFEST), "warc-manifest")
    commit(folder, manifest)
    manifest.drop("temporary").orderBy("part", "number").coalesce(1).write.json(f"{folder}/manifest")
    return manifest.drop("temporary")


def _headers(stream) -> dict[str, str]:
    found = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def read_records(stream) -> Iterator[dict]:
    """Records of an uncompressed WARC stream; raises if a digest doesn't fit its content."""
    while stream.readline():
        headers = _headers(stream)
        block = stream.read(int(headers["content-length"]))
        stream.read(4)
        if hashlib.sha256(block).hexdigest() != headers["warc-block-digest"].removeprefix("sha256:"):
            raise ValueError(f"damaged record {headers['warc-record-id']}")
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(re.search(rb"(?i)content-length: *(\d+)", http)[1])
        digest = headers["warc-payload-digest"].removeprefix("sha256:")
        revisit = headers["warc-type"] == "revisit"
        if not revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
            raise ValueError(f"damaged payload in {headers['warc-record-id']}")
        yield {"page_id": page_of(headers["warc-record-id"]), "payload_bytes": size, "payload_digest": digest,
               "record_type": headers["warc-type"],
               "refers_to": page_of(headers["warc-refers-to"]) if revisit else None,
               "url": headers["warc-target-uri"], "payload": None if revisit else payload}


def read_warc(folder: str, manifest: DataFrame, payload: bool = True) -> DataFrame:
    """Read the records of the files in ``manifest``, checking their digests."""
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
                        ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, path = open_folder(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                with storage.open_input_stream(f"{path}/{name}", compression=None) as raw, \
                        gzip.open(raw) as stream:
                    for record in read_records(stream):
                        if not payload:
                            record["payload"] = None
                        rows.append(record)
                        size += record["payload_bytes"] if payload else 100
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spread_files(manifest.select("name")).mapInArrow(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
             "url string, payload binary")
