import hashlib
import struct

import pytest
import zstandard
from pyspark.sql import functions as F

from matchfold.llm import warc

SCHEMA = "page_id bigint, url string, html string, payload string"
LONG = "<p>é</p>" * 100
# Pages made up for the test: repeated payloads above and below the revisit size, nulls, and a very long one.
ROWS = [(4, "http://a/ b", LONG, "x"), (2, None, LONG, None), (9, "http://c", LONG, "y"), (1, "u", "short", None),
        (3, "u", "short", None), (5, "u", None, None), (6, "u", "", None), (7, "u", "WARC/1.1\r\n\r\n" * 200_000, None)]


def round_trip(spark, rows):
    records = warc.page_records(spark.createDataFrame(rows, SCHEMA))
    return warc.read_archives(warc.write_archives(records)).collect()


def test_round_trip(spark):
    got = {int(r.record_id): r for r in round_trip(spark, ROWS)}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 7, 9]
    for page, url, html, _ in ROWS:
        payload, record = (html or "").encode(), got[page]
        revisit = html == LONG and page != 2
        assert (record.record_type, record.refers_to) == (("revisit", "2") if revisit else ("response", None))
        assert bytes(record.payload) == (b"" if revisit else payload)
        assert record.payload_digest == hashlib.sha256(payload).hexdigest() and record.payload_bytes == len(payload)


def test_empty_table(spark):
    assert round_trip(spark, []) == []


def archive(records, dictionary=b"WARC/1.1 example dictionary", packed=True):
    compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    head = zstandard.ZstdCompressor().compress(dictionary) if packed else dictionary
    return struct.pack("<II", warc.DICTIONARY_FRAME, len(head)) + head + b"".join(map(compressor.compress, records))


def record(body=b"hi", length=None, head=b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:1>\r\nWARC-Date: x\r\n"):
    return head + b"Content-Length: %d\r\n\r\n" % (len(body) if length is None else length) + body + b"\r\n\r\n"


@pytest.mark.parametrize("packed", [True, False])
def test_archives_of_other_writers(packed):
    frames = list(warc.read_frames(archive([record(), record(b"\r\n\r\n" * 3)], packed=packed)))
    assert [warc.parse_record(f)[1] for f in frames] == [b"hi", b"\r\n\r\n" * 3]
    plain = b"".join(zstandard.ZstdCompressor().compress(record(bytes([i]))) for i in range(3))
    assert [warc.parse_record(f)[1] for f in warc.read_frames(plain)] == [b"\0", b"\1", b"\2"]


@pytest.mark.parametrize("broken", [record(length=1), record(length=9), record(head=b"HTTP/1.1\r\n"), b"", record()[:-1],
                                    record(head=b"WARC/1.1\r\nWARC-Type: resource\r\n"), record(head=b"WARC/1.1\r\nno colon\r\n")])
def test_broken_records(broken):
    with pytest.raises(warc.BadArchive):
        for frame in warc.read_frames(archive([broken])):
            warc.parse_record(frame)


def test_cut_archives():
    whole = archive([record()])
    for end in (10, len(whole) - 1):
        with pytest.raises(warc.BadArchive):
            list(warc.read_frames(whole[:end]))


def test_pages_table(spark, small_root):
    got = warc.archived_pages(spark, small_root)
    pages = spark.read.parquet(f"{small_root}/pages.parquet")
    want = pages.select("page_id", F.octet_length("html").cast("bigint"), F.sha2(F.encode("html", "UTF-8"), 256))
    assert sorted(got.select("page_id", "payload_bytes", "payload_digest").collect()) == sorted(want.collect())
