import hashlib
import re

from pyspark.sql import functions as F

from matchfold.llm.exact_dedup import DOCUMENT_COPIES_SQL, ContentRegistry, document_copies, registry_of
from matchfold.session import scratch_path
from oracle import assert_same, duck

SCHEMA = "doc_id bigint, text string, digest string, lang string"
# Rows made up for the test: copies that differ in white space, a no-break space, nulls, repeated rows and ids.
ROWS = [(5, "a b", "x", "en"), (3, "ab", "y", None), (9, "a b", None, "en"), (4, None, None, None), (2, "", "z", "en"),
        (7, " \t\x0b\x0c\r\n", "z", "en"), (6, "ab ", None, "de"), (6, "ab ", None, "de"), (None, "ab", None, "de"),
        (8, "x" * 300_000, None, None), (1, "x" * 300_000, None, None), (None, "solo", None, None)]


def expected(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id))
    out = []
    for doc_id, text, *_ in rows:
        content = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        out.append((doc_id, min(groups[content])[2], len(groups[content]), hashlib.sha256(content.encode()).hexdigest()))
    return sorted(out, key=str)


def test_groups_and_kept_rows(spark):
    registry = registry_of(spark.createDataFrame(ROWS, SCHEMA))
    got = registry.groups().collect()
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.digest) for r in got], key=str) == expected(ROWS)
    assert sum(r.kept for r in got) == len({r.digest for r in got})
    assert all(r.doc_id == r.keep_id for r in got if r.kept)
    kept = registry.kept_documents()
    assert kept.columns == ["doc_id", "text", "digest", "lang"]
    assert sorted([r.doc_id for r in kept.collect()], key=str) == sorted([r.doc_id for r in got if r.kept], key=str)


def test_later_loads_meet_earlier_documents(spark):
    registry = ContentRegistry(spark, scratch_path(spark, "contents"))
    for load, rows in enumerate([ROWS[:4], ROWS[4:9], ROWS[9:]]):
        registry.add(spark.createDataFrame(rows, SCHEMA), str(load))
    got = [(r.doc_id, r.keep_id, r.group_size, r.digest) for r in registry.groups().collect()]
    assert sorted(got, key=str) == expected(ROWS)


def test_equal_digests_are_checked_byte_for_byte(spark):
    weak = lambda content: F.substring(F.sha2(content, 256), 1, 1)
    rows = [(i, f"text {i % 40}") for i in range(100)]
    registry = ContentRegistry(spark, scratch_path(spark, "contents"), digest=weak)
    registry.add(spark.createDataFrame(rows, "doc_id bigint, text string"), "0")
    got = {(r.doc_id, r.keep_id, r.group_size) for r in registry.groups().collect()}
    # The longest text of a group stays; all texts of one group have one length here.
    assert got == {(i, i % 40, 3 if i % 40 < 20 else 2) for i in range(100)}


def test_empty_table(spark):
    registry = registry_of(spark.createDataFrame([], SCHEMA))
    assert registry.groups().count() == 0 and registry.kept_documents().count() == 0


def test_documents_table(spark, small_root):
    assert_same(document_copies(spark, small_root), duck(small_root), DOCUMENT_COPIES_SQL)
