import random
from collections import Counter

from pyspark.sql import functions as F

from matchfold.llm import line_dedup
from matchfold.llm.line_dedup import documents_without_repeats, remove_repeated_chunks, unequal_chunks

SCHEMA = "doc_id bigint, text string, removed string"
PASSAGE = [f"shared line {i}" for i in range(12)]  # made up for the test


def test_shared_passages_go_and_own_lines_stay(spark):
    pick = random.Random(1)
    rows = []
    for i in range(40):
        own = [f"own {i} {pick.random()}" for _ in range(pick.randrange(1, 9))]
        at = pick.randrange(len(own) + 1)
        rows.append((i, "\n".join(own[:at] + PASSAGE + own[at:]), "x"))
    found = remove_repeated_chunks(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert found.columns == ["doc_id", "text", "removed", "removed_lines"]
    got = {r.doc_id: r for r in found.collect()}
    for i, text, _ in rows:
        before, after = text.split("\n"), got[i].text.split("\n")
        assert len(before) - len(after) == got[i].removed_lines and not Counter(after) - Counter(before)
        assert [x for x in after if x.startswith("own")] == [x for x in before if x.startswith("own")]
    assert got[0].text == rows[0][1]
    assert not [i for i, r in got.items() if i and "shared" in r.text]


def test_short_passages_go_whole(spark):
    # Passages of 2 to 4 lines made up for the test; some documents hold only a part, and blank lines differ.
    rows = [(0, "a0\np1\np2\np3\np4\nb0"), (1, "a1\np1\np2\np3\nb1"), (2, "a2\np2\n\np3\n\nb2"), (3, "p3 \np4"), (4, "a4\n\np1\n\nb4"), (5, "\np1\nb5"), (6, "\np1\nb6")]
    got = remove_repeated_chunks(spark.createDataFrame(rows, "doc_id bigint, text string"), least_characters=4).collect()
    assert sorted(map(tuple, got)) == [(0, rows[0][1], 0), (1, "a1\nb1", 3), (2, "a2\nb2", 4), (3, "", 2), (4, rows[4][1], 0), (5, rows[5][1], 0), (6, rows[6][1], 0)]


def test_closing_brackets_stay(spark):
    # Two functions made up for the test that share their last lines only.
    rows = [(i, f"void {name}() {{\n  if ({name}) {{\n    go({i});\n  }}\n}}") for i, name in enumerate(["open", "shut"])]
    got = remove_repeated_chunks(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, got)) == [(*row, 0) for row in rows]


def brute_force(texts, least):
    """Lines that stay: every two neighbouring lines are looked for in all earlier texts."""
    kept = []
    for i, lines in enumerate(texts):
        earlier = {pair for other in texts[:i] for pair in zip(other, other[1:])}
        repeated = [pair in earlier for pair in zip(lines, lines[1:])]
        gone, at = set(), 0
        while at < len(repeated):
            end = at
            while end < len(repeated) and repeated[end]:
                end += 1
            if end > at and sum(map(len, lines[at:end + 1])) >= least:
                gone |= set(range(at, end + 1))
            at = end + 1
        kept.append([line for at, line in enumerate(lines) if at not in gone])
    return kept


def test_equals_brute_force(spark):
    pick = random.Random(7)
    book = [f"line {i} " + "x" * pick.randrange(20) for i in range(400)]
    texts = []
    for i in range(60):
        lines = []
        for _ in range(pick.randrange(1, 6)):
            at = pick.randrange(len(book))
            lines += book[at:at + pick.choice([1, 2, 3, 8, 150])] + [f"own {i} {pick.random()}"] * pick.randrange(2)
        texts.append(lines)
    rows = [(i, "\n".join(lines)) for i, lines in enumerate(texts)]
    got = remove_repeated_chunks(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5), least_characters=60).collect()
    assert {r.doc_id: r.text for r in got} == {i: "\n".join(lines) for i, lines in enumerate(brute_force(texts, 60))}


def test_only_equal_bytes_count(spark):
    # Chunks with one hash and different texts, made up for the test.
    rows = [(1, 0, 1, 1, 0, 1, "a\nb"), (2, 3, 4, 1, 0, 1, "a\nb"), (3, 0, 1, 1, 0, 1, "a\nc"), (4, 5, 6, 4, 5, 1, "d\ne"), (5, 0, 1, 4, 5, 1, "d\ne")]
    chunks = spark.createDataFrame(rows, "row bigint, start int, end int, source bigint, source_start int, more int, content string")
    assert [tuple(r) for r in unequal_chunks(chunks).collect()] == [(3, 0, 1)]
    assert unequal_chunks(chunks.where("row <> 3")) is None


def test_unequal_chunks_stay(spark, monkeypatch):
    # A digest made up for the test that takes all lines of one length for equal.
    monkeypatch.setattr(line_dedup, "_digest", lambda value: F.encode(F.length(value).cast("string"), "utf-8"))
    rows = [(0, "aaa\nbbbb"), (1, "ccc\ndddd"), (2, "aaa\nbbbb")]
    got = remove_repeated_chunks(spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1), least_characters=4).collect()
    assert sorted(map(tuple, got)) == [(0, rows[0][1], 0), (1, rows[1][1], 0), (2, "", 2)]


def test_odd_rows(spark):
    long = " ".join(["word"] * 60)
    rows = [(None, f"a\n{long}\nb", None), (5, f"{long}\nc", None), (5, f"{long}\nc", None), (3, None, None), (2, "", None), (1, "", "x"),
            (7, "one line", None), (8, "one line", None), (9, "x\n" * 20_000, None)]
    got = sorted((r.doc_id or 0, r.text, r.removed_lines) for r in remove_repeated_chunks(spark.createDataFrame(rows, SCHEMA)).collect() if r.doc_id != 3)
    assert got == [(0, "a\nb", 1), (1, "", 0), (2, "", 0), (5, "", 2), (5, f"{long}\nc", 0), (7, "one line", 0), (8, "one line", 0), (9, "x\n" * 20_000, 0)]
    assert remove_repeated_chunks(spark.createDataFrame([], SCHEMA)).count() == 0


def test_documents_table(spark, small_root):
    found = documents_without_repeats(spark, small_root)
    assert found.count() == spark.read.parquet(f"{small_root}/documents.parquet").count()
    assert found.where("removed_lines > 0").count() > 10
