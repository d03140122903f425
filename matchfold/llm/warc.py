"""Web archives of Zstandard frames: writing WARC records and reading them back.

An archive is one file of the ``.warc.zst`` kind:

* a leading skippable frame (magic ``0x184D2A5D``) holds the dictionary, itself plain or compressed;
* every record is one Zstandard frame of its own, compressed with that dictionary;
* a record is a WARC/1.1 header, its payload and two line ends.

The reader loads the dictionary, decodes frame by frame, and rejects an archive whose records have
a wrong version, missing headers, a wrong length or a wrong payload digest.

Archives are rows of (path, content), the layout of Spark's ``binaryFile`` source: the reader takes
``spark.read.format("binaryFile").load("*.warc.zst")`` as well as archives written here. Each task
writes its own archives of bounded size, so no archive depends on the number of pages.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchfold.session import scratch_path
from matchfold.sources.feeds import read_table

DICTIONARY_FRAME = 0x184D2A5D
#: The four bytes that open a Zstandard frame.
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
LINE_END = b"\r\n"
#: Payloads shorter than this are always stored, never written as a revisit.
LEAST_REVISIT_BYTES = 100
#: An archive is closed when its compressed records reach this size.
ARCHIVE_BYTES = 8 << 20
#: Samples of this many payload bytes, from this many records, train an archive's dictionary.
DICTIONARY_SAMPLE_BYTES, DICTIONARY_SAMPLES, DICTIONARY_BYTES = 4096, 200, 16 << 10
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
                 "payload_bytes bigint, payload binary")


class BadArchive(ValueError):
    """An archive that breaks the format."""


def _record(row_id: str, kind: str, uri: str | None, refers_to: str | None, digest: str, size: int, payload: bytes) -> bytes:
    """One WARC record; a revisit carries the digest and size of the full payload but no body."""
    base32 = base64.b32encode(bytes.fromhex(digest)).decode()
    headers = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:page:{row_id}>"), ("WARC-Date", "1970-01-01T00:00:00Z"),
               ("WARC-Payload-Digest", f"sha256:{base32}"), ("X-Payload-Length", str(size)),
               ("Content-Type", "text/html; charset=utf-8"), ("Content-Length", str(len(payload)))]
    if uri is not None:
        headers.append(("WARC-Target-URI", "".join(uri.split())))
    if kind == "revisit":
        headers += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    head = "".join(f"{name}: {value}\r\n" for name, value in headers)
    return b"WARC/1.1\r\n" + head.encode() + LINE_END + payload + 2 * LINE_END


def _dictionary(samples: list[bytes]) -> bytes:
    """A dictionary trained on the samples, or the longest of them as raw content where too few to train."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return max(samples, key=len, default=b"")[:DICTIONARY_BYTES] or b"WARC/1.1\r\n"


def _archive(dictionary: bytes, frames: list[bytes]) -> bytes:
    packed = zstandard.ZstdCompressor().compress(dictionary)
    return struct.pack("<II", DICTIONARY_FRAME, len(packed)) + packed + b"".join(frames)


def _write_archives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    compressor, dictionary, frames, size = None, b"", [], 0
    name = lambda: f"{uuid.uuid4().hex}.warc.zst"
    for batch in batches:
        records = [_record(r.record_id, r.record_type, r.target_uri, r.refers_to, r.payload_digest, r.payload_bytes,
                           r.payload or b"") for r in batch.itertuples(index=False)]
        for record in records:
            if compressor is None:
                dictionary = _dictionary([x[:DICTIONARY_SAMPLE_BYTES] for x in records[:DICTIONARY_SAMPLES]])
                compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True)
            frames.append(compressor.compress(record))
            size += len(frames[-1])
            if size >= ARCHIVE_BYTES:
                yield pd.DataFrame({"path": [name()], "content": [_archive(dictionary, frames)]})
                compressor, frames, size = None, [], 0
    if frames:
        yield pd.DataFrame({"path": [name()], "content": [_archive(dictionary, frames)]})


def write_archives(records: DataFrame) -> DataFrame:
    """Archives (path, content) of the records, whose columns are those of RECORD_SCHEMA."""
    columns = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
    return records.select(*columns).mapInPandas(_write_archives, "path string, content binary")


def load_dictionary(archive: bytes) -> tuple[zstandard.ZstdCompressionDict | None, int]:
    """The dictionary in the leading skippable frame and where the records begin; None without one."""
    if len(archive) < 8 or struct.unpack_from("<I", archive)[0] != DICTIONARY_FRAME:
        return None, 0
    end = 8 + struct.unpack_from("<I", archive, 4)[0]
    if end > len(archive):
        raise BadArchive("the dictionary frame is cut off")
    content = archive[8:end]
    if content.startswith(FRAME_MAGIC):
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return zstandard.ZstdCompressionDict(content), end


def read_frames(archive: bytes) -> Iterator[bytes]:
    """The decoded frames, one record each. Skippable frames between records are passed over."""
    dictionary, at = load_dictionary(archive)
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    view, window = memoryview(archive), 1 << 16
    while at < len(archive):
        if len(archive) - at >= 8 and struct.unpack_from("<I", archive, at)[0] & 0xFFFFFFF0 == 0x184D2A50:
            at += 8 + struct.unpack_from("<I", archive, at + 4)[0]
            continue
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if at >= len(archive):
                raise BadArchive("the last frame is cut off")
            piece = view[at:at + window]
            try:
                parts.append(frame.decompress(piece))
            except zstandard.ZstdError as error:
                raise BadArchive(f"a frame cannot be decoded: {error}") from error
            at += len(piece) - len(frame.unused_data)
        yield b"".join(parts)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers (lower-case names) and payload of one record, validated."""
    head, gap, body = record.partition(2 * LINE_END)
    version, *lines = head.split(LINE_END)
    if not gap or version not in (b"WARC/1.0", b"WARC/1.1"):
        raise BadArchive("a record does not start with a WARC version and headers")
    headers = {}
    for line in lines:
        name, colon, value = line.decode().partition(":")
        if not colon:
            raise BadArchive(f"a header line has no colon: {line[:80]!r}")
        headers[name.strip().lower()] = value.strip()
    if lacking := {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys():
        raise BadArchive(f"a record lacks {sorted(lacking)}")
    length = headers["content-length"]
    if not length.isdigit() or len(body) != int(length) + 4 or body[-4:] != 2 * LINE_END:
        raise BadArchive(f"record {headers['warc-record-id']} is not as long as it says")
    return headers, body[:-4]


def _page_of(reference: str | None) -> str | None:
    return reference.removeprefix("<urn:page:").removesuffix(">") if reference else None


def _read_record(record: bytes) -> tuple:
    headers, payload = parse_record(record)
    kind, digest = headers["warc-type"], headers.get("warc-payload-digest", "")
    hexed = base64.b32decode(digest.removeprefix("sha256:")).hex() if digest.startswith("sha256:") else None
    if kind != "revisit" and hexed and hashlib.sha256(payload).hexdigest() != hexed:
        raise BadArchive(f"record {headers['warc-record-id']} does not match its payload digest")
    size = int(headers.get("x-payload-length", len(payload)))
    return (_page_of(headers["warc-record-id"]), kind, headers.get("warc-target-uri"), _page_of(headers.get("warc-refers-to")),
            hexed, size, payload)


def _read_archives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
    for batch in batches:
        for archive in batch["content"]:
            rows, size = [], 0
            for record in read_frames(archive):
                rows.append(_read_record(record))
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=columns)


def read_archives(archives: DataFrame) -> DataFrame:
    """The records (RECORD_SCHEMA) of archives (path, content); a broken archive fails with its reason."""
    return archives.select("content").mapInPandas(_read_archives, RECORD_SCHEMA)


def page_records(pages: DataFrame) -> DataFrame:
    """One record per page (page_id, url, html): of equal payloads of at least LEAST_REVISIT_BYTES bytes
    the smallest page_id is the response and the others revisit it; null html is an empty payload.

    Sizes and first pages are combined before the shuffle; only digests and ids are grouped.
    """
    page = pages.select(F.col("page_id").cast("string").alias("record_id"), F.col("page_id").alias("__id"),
                        F.col("url").alias("target_uri"), F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    page = page.withColumns({"payload_digest": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload").cast("bigint")})
    repeated = (page.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES).groupBy("payload_digest")
                .agg(F.min("__id").alias("__first"), F.count(F.lit(1)).alias("__copies")).where("__copies > 1")
                .select("payload_digest", "__first"))
    revisit = F.col("__first").isNotNull() & ~F.col("__id").eqNullSafe(F.col("__first"))
    return (page.join(repeated, "payload_digest", "left")
            .select("record_id", F.when(revisit, "revisit").otherwise("response").alias("record_type"), "target_uri",
                    F.when(revisit, F.col("__first")).cast("string").alias("refers_to"), "payload_digest", "payload_bytes",
                    F.when(~revisit, F.col("payload")).alias("payload")))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to archives, read the archives back, and list the records found in them."""
    folder = scratch_path(spark, "archives")
    write_archives(page_records(read_table(spark, root, "pages", ["page_id", "url", "html"]))).write.parquet(folder)
    records = read_archives(spark.read.parquet(folder))
    return records.select(F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast("bigint").alias("refers_to"))
