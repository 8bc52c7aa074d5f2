"""Zstandard-compressed web archives with a shared dictionary.

An archive file starts with a skippable frame that holds the compression
dictionary.  Each WARC record follows as a frame of its own, so a reader can
decode record by record.  Pages with the same content as another one become
revisit records that refer to it instead of repeating the content.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.runtime import ship_package

#: Equal contents of at least this many bytes are stored once.
REVISIT_BYTES = 100
#: The dictionary is trained on about this many pages, and this much of each.
SAMPLE_PAGES, SAMPLE_BYTES, DICTIONARY_BYTES = 1000, 8192, 64 << 10

_SKIPPABLE, _DICTIONARY, _FRAME = 0x184D2A50, 0x184D2A5D, b"\x28\xb5\x2f\xfd"
#: An empty skippable frame.  It ends each row of the text writer, and readers pass over it.
_SEPARATOR = _SKIPPABLE.to_bytes(4, "little").decode() + "\0" * 4
_VERSION = b"WARC/1.1"
_REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")
_CHUNK = 16 << 10
_OUT_BYTES = 8 << 20


def train_dictionary(pages: DataFrame, rows: int, id_col: str, content_col: str) -> bytes:
    """A compression dictionary from a bounded sample of the pages; empty without enough of them."""
    part = F.pmod(F.xxhash64(id_col), F.lit(max(1, rows // SAMPLE_PAGES)))
    sample = (pages.filter(part == 0).select(F.substring(F.encode(content_col, "UTF-8"), 1, SAMPLE_BYTES))
              .limit(2 * SAMPLE_PAGES).collect())
    samples = sorted(bytes(r[0]) for r in sample if r[0])
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few or too small samples
        return b""


def _record(page: dict, date: str) -> bytes:
    """A response record with the page's content, or a revisit record with its HTTP headers only."""
    content, earlier = page["content"], page["refers_to"]
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
            % len(content))
    block = http if earlier is not None else http + content
    headers = [("WARC-Type", "response" if earlier is None else "revisit"),
               ("WARC-Record-ID", f"<urn:page:{'' if page['page_id'] is None else page['page_id']}>"),
               ("WARC-Date", date),
               ("WARC-Payload-Digest", f"sha256:{page['digest']}"),
               ("Content-Type", "application/http; msgtype=response"),
               ("Content-Length", str(len(block)))]
    if page["url"] is not None:
        uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"])
        headers.append(("WARC-Target-URI", uri))
    if earlier is not None:
        headers += [("WARC-Refers-To", f"<urn:page:{earlier}>"),
                    ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    lines = b"".join(f"{name}: {value}\r\n".encode() for name, value in headers)
    return _VERSION + b"\r\n" + lines + b"\r\n" + block + b"\r\n\r\n"


def write_archives(spark: SparkSession, pages: DataFrame, folder: str, id_col: str = "page_id",
                   url_col: str = "url", content_col: str = "html",
                   date: str = "1970-01-01T00:00:00Z", archive_bytes: int = 256 << 20,
                   archive_rows: int = 50_000) -> None:
    """Write one record per page to archives in ``folder``.

    Of pages with equal contents of at least 100 bytes, the one with the smallest
    id is a response and the others revisit it; repeated rows of that id are all
    responses.  Null content is empty, a page without a URL gets no target, and
    an empty table gives files without records.  An archive ends after
    ``archive_bytes`` or ``archive_rows`` frames, and the next one starts with the
    dictionary again.
    """
    ship_package(spark)
    content = F.encode(F.coalesce(content_col, F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                        content.alias("content")).withColumn("digest", F.sha2("content", 256))
    dictionary = train_dictionary(pages, pages.count(), id_col, content_col)
    repeated = (rows.filter(F.octet_length("content") >= REVISIT_BYTES).groupBy("digest")
                .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
                .filter("n > 1").select("digest", "first_id"))
    # As a table of known size, it lets Spark spare the contents a shuffle where it is small.
    repeated = stored(spark, repeated, "repeated-contents")
    earlier = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    records = rows.join(repeated, "digest", "left").withColumn("refers_to", earlier).drop("first_id")
    shared = spark.sparkContext.broadcast(dictionary)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = shared.value
        if data:
            known = zstandard.ZstdCompressionDict(data)
            known.precompute_compress(level=3)
            compressor = zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=True)
            first = [_DICTIONARY.to_bytes(4, "little") + len(data).to_bytes(4, "little") + data]
        else:
            compressor, first = zstandard.ZstdCompressor(level=3, write_checksum=True), []
        rows = size = 0
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                frames = []
                for page in batch.slice(start, 256).to_pylist():
                    if rows % archive_rows == 0:
                        frames += first
                        rows += len(first)
                    frames.append(compressor.compress(_record(page, date)))
                    rows, size = rows + 1, size + len(frames[-1])
                    if size >= archive_bytes:
                        # Spark starts a file every so many rows; empty ones fill up this archive.
                        missing = -rows % archive_rows
                        frames += [b""] * missing
                        rows, size = rows + missing, 0
                yield pa.RecordBatch.from_pydict({"frame": pa.array(frames, pa.binary())})

    (records.mapInArrow(compress, "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", _SEPARATOR).option("maxRecordsPerFile", archive_rows).text(folder))


def _frames(data: memoryview) -> Iterator[bytes]:
    """The decoded records of an archive, one per frame."""
    at, decompressor = 0, zstandard.ZstdDecompressor()
    while at < len(data):
        magic = int.from_bytes(data[at:at + 4], "little")
        if magic & ~0xF == _SKIPPABLE:
            size = int.from_bytes(data[at + 4:at + 8], "little")
            if magic == _DICTIONARY and at == 0:
                held = bytes(data[8:8 + size])
                if held.startswith(_FRAME):  # the dictionary may itself be compressed
                    held = zstandard.ZstdDecompressor().decompressobj().decompress(held)
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(held))
            at += 8 + size
            continue
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            chunk = data[at:at + _CHUNK]
            if not chunk:
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(chunk))
            at += len(chunk)
        at -= len(frame.unused_data)
        yield b"".join(parts)


def _header_lines(data: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in data.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(data: bytes) -> dict:
    """A record's fields, or what is wrong with it in ``problem``."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = _header_lines(head)
    record = {"record_type": headers.get("warc-type"), "record_id": headers.get("warc-record-id"),
              "refers_to": headers.get("warc-refers-to"), "target_uri": headers.get("warc-target-uri")}
    missing = [name for name in _REQUIRED if not headers.get(name)]
    if not head.startswith(_VERSION + b"\r\n"):
        return record | {"problem": "not a WARC/1.1 record"}
    if missing:
        return record | {"problem": "missing " + ", ".join(missing)}
    if headers["content-length"] != str(len(rest) - 4) or not rest.endswith(b"\r\n\r\n"):
        return record | {"problem": "the length differs from Content-Length"}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    size = _header_lines(http).get("content-length", "")
    digest = headers.get("warc-payload-digest", "").removeprefix("sha256:")
    record |= {"payload_bytes": int(size) if size.isdecimal() else None, "payload_digest": digest}
    if record["record_type"] == "response":
        if size != str(len(payload)):
            return record | {"problem": "the payload's length differs from its header"}
        if digest != hashlib.sha256(payload).hexdigest():
            return record | {"problem": "the payload differs from its digest"}
        record["payload"] = payload
    return record


_FIELDS = pa.schema([("record_type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()),
                     ("target_uri", pa.string()), ("payload_bytes", pa.int64()),
                     ("payload_digest", pa.string()), ("payload", pa.binary()), ("problem", pa.string())])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``.

    Returns record_type, record_id, refers_to, target_uri, payload_bytes and
    payload_digest (of the full content, also for revisits), payload (of
    responses) and problem.  ``problem`` is null for a valid record; a damaged
    archive gives its records up to the damage and then a row with the problem.
    """
    ship_package(spark)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                records, size = [], 0
                try:
                    for data in _frames(memoryview(content.as_buffer())):
                        records.append(parse_record(data))
                        size += len(data)
                        if size > _OUT_BYTES:
                            yield pa.RecordBatch.from_pylist(records, _FIELDS)
                            records, size = [], 0
                except (ValueError, zstandard.ZstdError) as damage:
                    records.append({"problem": str(damage)})
                yield pa.RecordBatch.from_pylist(records, _FIELDS)

    types = ("record_type string, record_id string, refers_to string, target_uri string, "
             "payload_bytes long, payload_digest string, payload binary, problem string")
    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(decode, types)
