"""WARC archives: write pages, and turn single-stream gzip archives into seekable ones.

An archive compressed as one gzip stream can only be read from its start. The normaliser inflates
such a file once and writes every record as a gzip member of its own, with a sidecar index of
offsets, so that readers fetch single records. Records whose payload another record holds already
become revisits without a payload.

Files go to a folder that all executors share, under names that no two attempts of a task have in
common; the tables returned name the files of the attempts that succeeded.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnmart.session import cut_lineage, scratch_path

ARCHIVE_BYTES = 256 << 20  # of records before compression
MIN_REVISIT_BYTES = 1000
WRITTEN = "2024-01-01T00:00:00Z"  # pages carry no fetch time

_GZIP = 31  # zlib's window bits for a gzip stream
_CHUNK = 1 << 20


def _open(path: str, write: bool = False):
    system, inner = pa.fs.FileSystem.from_uri(path)
    if write:
        system.create_dir(inner.rpartition("/")[0], recursive=True)
        return system.open_output_stream(inner, compression=None)
    return system.open_input_file(inner)


def _record(kind: str, page, url: str | None, payload: bytes, digest: bytes, length: int, refers_to=None) -> bytes:
    """A WARC record around an HTTP response; ``length`` is that of the full payload."""
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n").encode() + payload
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:x-page:{page}>", f"WARC-Date: {WRITTEN}",
             f"WARC-Target-URI: {' '.join((url or 'urn:x-none').split())}",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if kind == "revisit":
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:x-page:{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _parse(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n") if ": " in line)


def records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record in a gzip file of one or many members."""
    inflate, held = zlib.decompressobj(_GZIP), bytearray()
    for chunk in chunks:
        while chunk:
            held += inflate.decompress(chunk)
            chunk = inflate.unused_data
            if inflate.eof:
                inflate = zlib.decompressobj(_GZIP)
        at = 0
        while (end := held.find(b"\r\n\r\n", at)) >= 0:
            headers = _parse(bytes(held[at:end]))
            stop = end + 4 + int(headers["Content-Length"])
            if len(held) < stop + 4:
                break
            yield headers, bytes(held[end + 4:stop])
            at = stop + 4
        del held[:at]


def _page(value: str) -> int | None:
    number = value.removeprefix("<urn:x-page:").removesuffix(">")
    return None if number == "None" else int(number)


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as responses into archives of one gzip stream each.

    Returns a row per record: ``archive``, its ``number`` there, ``page_id``, ``payload_bytes`` and
    ``digest``. A NULL html is an empty payload.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = squeeze = path = None
        size = number = 0
        for batch in batches:
            rows = []
            for page, url, html in zip(*[batch[c].to_pylist() for c in ("page_id", "url", "html")], strict=True):
                if out is None:
                    path = f"{folder}/crawl-{uuid.uuid4().hex}.warc.gz"
                    out, squeeze, size, number = _open(path, write=True), zlib.compressobj(1, zlib.DEFLATED, _GZIP), 0, 0
                payload = (html or "").encode()
                digest = hashlib.sha1(payload).digest()
                record = _record("response", page, url, payload, digest, len(payload))
                out.write(squeeze.compress(record))
                rows.append((path, number, page, len(payload), digest.hex()))
                size, number = size + len(record), number + 1
                if size > archive_bytes:
                    out.write(squeeze.flush())
                    out.close()
                    out = None
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()), strict=True)],
                    names=["archive", "number", "page_id", "payload_bytes", "digest"])
        if out is not None:
            out.write(squeeze.flush())
            out.close()

    return cut_lineage(pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        write, "archive string, number long, page_id long, payload_bytes long, digest string"), "records")


def with_originals(found: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add ``revisit`` and ``original`` to the records of ``write_archives``.

    Of records with equal payloads of ``min_bytes`` or more, the one with the largest page_id stays a
    response, and ``original`` names its page for the others. Ties go to one of the records.
    """
    best = (found.where(F.col("payload_bytes") >= min_bytes).groupBy("digest")
            .agg(F.max(F.struct("page_id", "archive", "number")).alias("best"), F.count("*").alias("copies"))
            .where("copies > 1").select("digest", "best"))
    own = F.struct("page_id", "archive", "number").eqNullSafe(F.col("best"))
    return (found.join(best, "digest", "left")
            .withColumn("revisit", F.col("best").isNotNull() & ~own)
            .withColumn("original", F.when(F.col("revisit"), F.col("best.page_id"))).drop("best"))


def normalise_archives(decided: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive record by record; returns a row per new archive with its index file.

    ``decided`` has a row per record with ``archive``, ``number``, ``revisit`` and ``original``. The
    index holds a JSON line per record: offset, length, type and page.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, revisits in zip(batch["archive"].to_pylist(), batch["revisits"].to_pylist(), strict=True):
                originals = {entry["number"]: entry["original"] for entry in revisits}
                path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                offset = 0
                with _open(name) as source, _open(path, write=True) as out, _open(f"{path}.index", write=True) as index:
                    for number, (headers, block) in enumerate(records(iter(lambda source=source: source.read(_CHUNK), b""))):
                        page, payload = _page(headers["WARC-Record-ID"]), block[block.index(b"\r\n\r\n") + 4:]
                        kind = "revisit" if number in originals else "response"
                        digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
                        record = _record(kind, page, headers["WARC-Target-URI"], b"" if kind == "revisit" else payload,
                                         digest, len(payload), originals.get(number))
                        squeeze = zlib.compressobj(6, zlib.DEFLATED, _GZIP)
                        member = squeeze.compress(record) + squeeze.flush()
                        out.write(member)
                        index.write(json.dumps({"offset": offset, "length": len(member), "type": kind, "page": page}).encode() + b"\n")
                        offset += len(member)
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([f"{path}.index"])], names=["archive", "index"])

    # A row per archive is small, the archive behind it is not: each gets a task of its own.
    revisits = F.collect_list(F.when(F.col("revisit"), F.struct("number", "original")))
    plans = cut_lineage(decided.groupBy("archive").agg(revisits.alias("revisits")), "revisits")
    return cut_lineage(plans.repartition(max(1, plans.count())).mapInArrow(rewrite, "archive string, index string"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of indexed archives, each fetched by its offset.

    ``payload_digest`` is computed anew for responses and taken from the header for revisits;
    ``payload_bytes`` is the length of the full payload.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, index in zip(batch["archive"].to_pylist(), batch["index"].to_pylist(), strict=True):
                rows = []
                with _open(index) as lines, _open(path) as archive:
                    for entry in map(json.loads, lines.read().splitlines()):
                        archive.seek(entry["offset"])
                        (headers, block), = records(iter([archive.read(entry["length"])]))
                        head, _, payload = block.partition(b"\r\n\r\n")
                        kind, refers = headers["WARC-Type"], headers.get("WARC-Refers-To")
                        digest = (hashlib.sha1(payload).hexdigest() if kind == "response" else
                                  base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex())
                        rows.append((_page(headers["WARC-Record-ID"]), int(_parse(head)["Content-Length"]), digest, kind,
                                     _page(refers) if refers else None))
                for at in range(0, len(rows), 10_000):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows[at:at + 10_000], strict=True), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()), strict=True)],
                        names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    count = max(1, archives.count())
    return archives.repartition(count).mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark, tables: str) -> DataFrame:
    """All pages, written to WARC archives, normalised there and read back record by record."""
    folder = scratch_path(spark, "warc")
    found = write_archives(spark.read.parquet(f"{tables}/pages.parquet"), f"{folder}/crawl")
    return read_archives(normalise_archives(with_originals(found), f"{folder}/indexed"))
