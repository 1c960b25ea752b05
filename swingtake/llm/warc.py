"""WARC archives of pages, normalised to one gzip member per record.

Crawlers often deliver an archive as one gzip stream, which can only be read from
its start.  The normaliser inflates such a stream once, writes every record as a
member of its own, and keeps a sidecar index of their offsets, so that readers
can open any record.  Payloads that repeat are stored once; the other records
revisit it.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swingtake.llm.files import new_file, open_file, write_file
from swingtake.llm.runtime import scratch_path, settle, ship_package
from swingtake.operators.small import bounded_broadcast

LEAST_SHARED = 1000         # bytes from which equal payloads are stored once
FILE_BYTES = 64_000_000     # payload bytes after which a task starts its next archive
_CHUNK = 1 << 20
_EPOCH = "1970-01-01T00:00:00Z"     # pages carry no date; equal input gives equal archives

_FILES = "path string, index string, n_records long"
_RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
            "payload_digest string, payload binary")


def _header_value(value: str | None) -> str:
    return " ".join((value or "").split())


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit carries the digest and length of its payload, not the payload."""
    body = b"" if refers_to is not None else payload
    headers = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {_EPOCH}",
        f"WARC-Target-URI: {_header_value(url)}", f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Payload-Length: {len(payload)}", "Content-Type: text/html; charset=utf-8"]
    if refers_to is not None:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    f"WARC-Refers-To: <urn:page:{refers_to}>"]
    headers.append(f"Content-Length: {len(body)}")
    return "\r\n".join(headers).encode("utf-8") + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_header(block: bytes) -> dict[str, str]:
    """Header fields of a record by lower-case name."""
    version, *lines = block.decode("utf-8").split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    return {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}


def inflate(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """The content of a gzip file, of one member or of many, read once from its start."""
    stream = zlib.decompressobj(31)
    for chunk in chunks:
        while chunk:
            if stream.eof:
                stream = zlib.decompressobj(31)
            yield stream.decompress(chunk)
            chunk = stream.unused_data
    if not stream.eof:
        raise ValueError("the archive ends inside a gzip member")


def split_records(content: Iterable[bytes]) -> Iterator[bytes]:
    """The records of an archive, as whole byte strings."""
    held, need = bytearray(), 0
    for part in content:
        held += part
        while True:
            if not need:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                need = end + 8 + int(parse_header(bytes(held[:end]))["content-length"])
            if len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = 0
    if held:
        raise ValueError("the archive ends inside a record")


def _chunks(path: str) -> Iterator[bytes]:
    with open_file(path) as f:
        while chunk := f.read(_CHUNK):
            yield chunk


def _deflate(parts: Iterable[bytes]) -> Iterator[bytes]:
    stream = zlib.compressobj(6, zlib.DEFLATED, 31)
    for part in parts:
        yield stream.compress(part)
    yield stream.flush()


def _write_task(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        ended = False

        def archive() -> Iterator[bytes]:
            nonlocal ended
            size = 0
            for page_id, url, html, digest, refers_to in rows:
                payload = (html.as_py() or "").encode("utf-8")
                yield record(page_id.as_py(), url.as_py(), payload, digest.as_py(), refers_to.as_py())
                size += len(payload)
                if size >= FILE_BYTES:
                    return
            ended = True

        while not ended:
            path = new_file(folder, ".warc.gz")
            write_file(path, _deflate(archive()))
            yield pa.RecordBatch.from_pydict({"path": [path]})
    return write


def write_archives(pages: DataFrame, folder: str | None = None, id_column: str = "page_id",
                   url_column: str = "url", payload_column: str = "html") -> DataFrame:
    """Write one record per page into archives that are single gzip streams.

    A null payload counts as empty.  Of the pages with equal payloads of at
    least 1000 bytes, those with the largest id are responses and the others
    revisit it.  Returns the ``path`` of every archive; files of failed attempts
    are not listed.
    """
    spark = pages.sparkSession
    ship_package(spark)
    payload = F.coalesce(F.col(payload_column), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"),
                        F.col(payload_column).alias("payload"), F.sha1(payload).alias("digest"),
                        F.octet_length(payload).alias("size"))
    repeated = settle(rows.where(F.col("size") >= LEAST_SHARED).groupBy("digest")
                      .agg(F.max("id").alias("stored_in"), F.count(F.lit(1)).alias("n"))
                      .where("n > 1").drop("n"), "repeated-payloads")
    refers_to = F.when((F.col("size") >= LEAST_SHARED) & ~F.col("id").eqNullSafe(F.col("stored_in")),
                       F.col("stored_in"))
    return settle(rows.join(bounded_broadcast(repeated), "digest", "left")
                  .select("id", "url", "payload", "digest", refers_to.alias("refers_to"))
                  .mapInArrow(_write_task(folder or scratch_path(spark, "archives")), "path string"),
                  "archive-list")


def _normalise_task(folder: str):
    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            index: list[bytes] = []
            offset = 0

            def members(source: str = path) -> Iterator[bytes]:
                nonlocal offset
                for one in split_records(inflate(_chunks(source))):
                    member = b"".join(_deflate([one]))
                    header = parse_header(one[:one.index(b"\r\n\r\n")])
                    index.append(json.dumps({"id": header.get("warc-record-id"), "offset": offset,
                                             "length": len(member)}).encode() + b"\n")
                    offset += len(member)
                    yield member

            out = new_file(folder, ".warc.gz")
            write_file(out, members())
            write_file(out + ".index", index)
            yield pa.RecordBatch.from_pydict({"path": [out], "index": [out + ".index"], "n_records": [len(index)]})
    return normalise


def normalise_archives(archives: DataFrame, folder: str | None = None) -> DataFrame:
    """Rewrite archives (``path``) with a gzip member per record and an index beside each.

    The index has a JSON line per record with its id, offset and length.
    """
    spark = archives.sparkSession
    ship_package(spark)
    n = archives.count()
    return settle(archives.select("path").repartition(max(1, n))
                  .mapInArrow(_normalise_task(folder or scratch_path(spark, "archives")), _FILES), "archive-list")


def _read_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in _RECORDS.split(", ")]
    for batch in batches:
        for path, index in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            places = [json.loads(line) for line in b"".join(_chunks(index)).splitlines()]
            with open_file(path) as f:
                for at in range(0, len(places), 200):
                    rows = []
                    for place in places[at:at + 200]:
                        f.seek(place["offset"])
                        head, _, body = zlib.decompress(f.read(place["length"]), 31).partition(b"\r\n\r\n")
                        h = parse_header(head)
                        number = [int(x) if (x := h.get(k, "")[10:-1]) else None
                                  for k in ("warc-record-id", "warc-refers-to")]
                        rows.append((number[0], h["warc-target-uri"], h["warc-type"], number[1],
                                     int(h["warc-payload-length"]), h["warc-payload-digest"].removeprefix("sha1:"),
                                     body[:int(h["content-length"])] if h["warc-type"] == "response" else None))
                    kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def read_archives(spark: SparkSession, archives: DataFrame) -> DataFrame:
    """The records of normalised archives, each opened at its indexed offset.

    Revisits have a null ``payload`` and the id of the page that holds it.
    """
    ship_package(spark)
    return (archives.select("path", "index").repartition(max(1, archives.count()))
            .mapInArrow(_read_task, _RECORDS))
