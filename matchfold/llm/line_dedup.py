"""Removing passages that repeat across documents.

A hash rolls over the digests of neighbouring lines. It decides where chunks of lines begin and end, so
boundaries depend on the lines alone and move with them:

* where the hash starts or stops being one that another document has, or where it goes on in another
  document or at another place there. A repeated run thus goes from its first line to its last, whatever
  stands around it and wherever else parts of it occur;
* at one in CHUNK_LINES values of the hash, which keeps the chunks of long copies short.

The texts of a chunk and of its first occurrence are then fetched by row and compared byte for byte.
A run counts from LEAST_CHARACTERS characters on, so closing brackets and other short lines that happen to
follow each other stay. One line of LONG_WORDS words or more is a chunk of its own.

Blank lines and white space at the end of lines make no difference: neighbours are lines with text, and
the blank lines after a line go or stay with it. Groups are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchfold.session import scratch_path
from matchfold.sources.feeds import read_table

#: Lines of so many words are passages of their own.
LONG_WORDS = 50
#: Shorter repeated runs stay.
LEAST_CHARACTERS = 100
#: Lines between two boundaries inside a repeated run, on average.
CHUNK_LINES = 64
#: A line break before a line with text.
BREAK = r"\n(?=[^\S\n]*+\S)"


def _digest(value: Column) -> Column:
    return F.unhex(F.sha2(value, 256))


def _trimmed(line: Column) -> Column:
    return F.rtrim(line, F.lit(" \t\r\n\x0b\f"))


def _marks(line: Column) -> Column:
    """Digest of a line, null if it is blank, its characters, and whether it is long."""
    text = _trimmed(line)
    return F.struct(F.when(text != "", _digest(text)).alias("digest"), F.char_length(text).alias("size"),
                    line.rlike(rf"^\s*+(?:\S++\s++){{{LONG_WORDS - 1}}}\S").alias("long"))


def rolling_hashes(marks: Column) -> Column:
    """The hash of every two neighbouring lines and of every long line, with the first and last position and
    the characters of both. The argument must be a stored column, as it is read per line."""
    def ending(mark: Column, at: Column) -> Column:
        before = F.get(marks, at - 1)
        pair = F.when(~(mark["long"] & before["long"]), _digest(F.concat(before["digest"], mark["digest"])))
        return F.array(F.struct(F.when(mark["long"], mark["digest"]).alias("digest"), at.alias("start"), at.alias("end"),
                                F.lit(0).alias("size_before"), mark["size"].alias("size")),
                       F.struct(pair.alias("digest"), (at - 1).alias("start"), at.alias("end"), before["size"].alias("size_before"), mark["size"].alias("size")))

    return F.filter(F.flatten(F.transform(marks, ending)), lambda found: found["digest"].isNotNull())


def repeated_chunks(repeats: DataFrame, least_characters: int) -> DataFrame:
    """Chunks (row, start, end, source, source_start) from rolling hashes that an earlier document has."""
    in_order = Window.partitionBy("row").orderBy("start", "end")
    last = F.col("last")
    apart = F.coalesce(F.col("start") > last["end"], F.lit(True))
    boundary = (F.col("apart") | (F.col("source") != last["source"]) | (F.col("shift") != last["shift"])
                | (F.crc32(last["digest"]) % CHUNK_LINES == 0))
    return (repeats.withColumn("shift", F.col("source_start") - F.col("start"))
            .withColumn("last", F.lag(F.struct("digest", "end", "source", "shift")).over(in_order))
            .withColumn("apart", apart).withColumn("boundary", boundary)
            .withColumn("run", F.count_if("apart").over(in_order)).withColumn("chunk", F.count_if("boundary").over(in_order))
            .withColumn("characters", F.sum(F.col("size") + F.when(F.col("apart"), F.col("size_before")).otherwise(0)).over(Window.partitionBy("row", "run")))
            .where(F.col("characters") >= least_characters)
            .groupBy("row", "chunk").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("source").alias("source"),
                                         F.min("source_start").alias("source_start"))
            .drop("chunk"))


def parts_by_row(chunks: DataFrame) -> DataFrame:
    """All chunks of a row and all first occurrences in it (those with source = row) in one list."""
    originals = chunks.select(F.col("source").alias("row"), F.col("source_start").alias("start"),
                              (F.col("source_start") + F.col("end") - F.col("start")).alias("end"), "source", "source_start").distinct()
    return chunks.unionByName(originals).groupBy("row").agg(F.collect_list(F.struct("start", "end", "source", "source_start")).alias("parts"))


def contents_of(texts: DataFrame) -> DataFrame:
    """One row per chunk and first occurrence, with its text."""
    def text(part: Column) -> Column:
        return F.array_join(F.transform(F.slice("lines", part["start"] + 1, part["end"] - part["start"] + 1), _trimmed), "\n")

    return (texts.where(F.col("parts").isNotNull())
            .select("row", F.explode(F.transform("parts", lambda part: F.struct(part.alias("part"), text(part).alias("content")))).alias("found"))
            .select("row", "found.part.*", "found.content", (F.col("found.part.end") - F.col("found.part.start")).alias("more")))


def unequal_chunks(contents: DataFrame) -> DataFrame | None:
    """Chunks (row, start, end) whose text is not byte for byte that of their first occurrence; None if there are none."""
    place = ["source", "source_start", "more"]
    differing = (contents.groupBy(*place).agg(F.min("content").alias("low"), F.max("content").alias("high"))
                 .where("low <> high").select(*place))
    if differing.isEmpty():
        return None
    return (contents.where("row <> source").join(differing, place, "left_semi")
            .join(contents.where("row = source"), [*place, "content"], "left_anti").select("row", "start", "end"))


def remove_repeated_chunks(documents: DataFrame, least_characters: int = LEAST_CHARACTERS) -> DataFrame:
    """The documents (doc_id, text, any other columns) without repeated passages, plus removed_lines.

    A repeated passage stays in the document with the smallest id; nulls come last, and of rows with one
    id the one stored first counts. Null and empty texts are returned as they are.
    """
    spark, folder = documents.sparkSession, scratch_path(documents.sparkSession, "lines")

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    lines = F.split("text", BREAK)
    stored = saved(documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"]).alias("document"),
                                    F.monotonically_increasing_id().alias("row"), lines.alias("lines"),
                                    F.transform(lines, _marks).alias("marks")), "lines")

    found = (stored.select("row", F.col("document.doc_id").alias("doc_id"), F.explode(rolling_hashes(F.col("marks"))).alias("found"))
             .select("row", "doc_id", "found.*"))
    place = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row", "start")
    firsts = saved(found.groupBy("digest").agg(F.min(place).alias("first"), (F.min("row") != F.max("row")).alias("several"))
                   .where("several").select("digest", F.col("first.row").alias("source"), F.col("first.start").alias("source_start")), "firsts")
    repeats = found.drop("doc_id").join(firsts, "digest").where(F.col("row") != F.col("source"))
    chunks = saved(repeated_chunks(repeats, least_characters), "chunks")
    # Chunks grow with the texts, so the plan is the same at every size: one shuffle of the texts, no broadcast.
    texts = saved(stored.drop("marks").join(parts_by_row(chunks).hint("merge"), "row", "left"), "texts")
    repeated, unequal = F.filter("parts", lambda part: part["source"] != F.col("row")), unequal_chunks(contents_of(texts))
    if unequal is not None:
        texts = texts.join(unequal.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("unequal")), "row", "left")
        repeated = F.filter(repeated, lambda part: ~F.coalesce(F.array_contains("unequal", F.struct(part["start"], part["end"])), F.lit(False)))
    texts = texts.withColumn("removed", F.array_distinct(F.flatten(F.transform(repeated, lambda part: F.sequence(part["start"], part["end"])))))

    left = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed"), lambda at: F.get("lines", at))
    text = F.when(F.col("removed").isNull(), F.array_join("lines", "\n")).otherwise(F.array_join(left, "\n"))
    # Each removed line takes the blank lines after it along.
    n_lines = F.aggregate("removed", F.lit(0), lambda n, at: n + F.size(F.split(F.get("lines", at), "\n")))
    return (texts.select(*[F.col("document")[c].alias(c) if c != "text" else text.alias("text") for c in documents.columns if c != "removed_lines"],
                         F.coalesce(n_lines, F.lit(0)).cast("bigint").alias("removed_lines")))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its repeated passages removed and the number of lines that went."""
    return remove_repeated_chunks(read_table(spark, root, "documents", ["doc_id", "text"]))
