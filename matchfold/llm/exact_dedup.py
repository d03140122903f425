"""Exact deduplication of arriving documents with keyed streaming state.

Documents are equal when their texts are identical after white space is deleted. A
:class:`ContentRegistry` is a folder on shared storage that grows with every load:

* ``arrivals`` keeps each document with its id, digest, length and locator;
* a streaming aggregate over the arrivals holds one entry per digest in a disk-backed state
  store, without expiry: how many documents had it, and the id and content locator of the best one;
* ``entries`` receives the entries that each micro-batch changed.

Equal digests are only a hit. The contents behind every hit are read through their locators and
compared byte for byte; texts that merely share a digest are told apart and grouped by content.

Large groups never meet in one task: state, sizes and byte comparison are aggregates that Spark
combines before the shuffle, and contents are fetched by locator, which is unique.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchfold.session import scratch_path
from matchfold.sources.feeds import read_table

ENTRY_SCHEMA = "digest string, copies bigint, best struct<n_chars:int,id_rank:bigint,doc_id:bigint,locator:struct<load:string,row:bigint>>"
#: State lives on disk; many small stores save changes only and do not reserve space ahead.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def stripped(text: Column) -> Column:
    """The text without spaces, tabs, line ends, vertical tabs and form feeds; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def sha256(content: Column) -> Column:
    """Lower-case hex SHA-256 of the content in UTF-8."""
    return F.sha2(content, 256)


def best_document() -> Column:
    """Orders documents by the length of the original text, then the smallest id: ``~x`` reverses
    the order of integers and leaves null last."""
    return F.struct("n_chars", F.bitwise_not("doc_id").alias("id_rank"), "doc_id", "locator")


@contextmanager
def _disk_backed_state(spark: SparkSession):
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


class ContentRegistry:
    """Every document content seen so far, kept in ``folder`` on shared storage.

    ``digest`` maps stripped content to its key; any function of the content gives right groups,
    a weak one only costs more byte comparisons.
    """

    def __init__(self, spark: SparkSession, folder: str, digest: Callable[[Column], Column] = sha256):
        self.spark, self.folder, self.digest = spark, folder.rstrip("/"), digest

    def add(self, documents: DataFrame, load: str) -> None:
        """Take in the documents of one load, named by the caller: doc_id bigint, text string and any
        other columns, which are kept with them. Null texts count as empty; null ids are allowed."""
        text = F.coalesce(F.col("text"), F.lit(""))
        (documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"),
                          F.col("doc_id").cast("bigint").alias("doc_id"), F.char_length(text).alias("n_chars"),
                          self.digest(stripped(text)).alias("digest"),
                          F.struct(F.lit(load).alias("load"), F.monotonically_increasing_id().alias("row")).alias("locator"))
         .write.mode("append").parquet(f"{self.folder}/arrivals"))
        self._update_state()

    def _update_state(self) -> None:
        """Fold new arrivals into the keyed state and save the entries that changed."""
        stream = self.spark.readStream.schema(self._arrivals().schema).parquet(f"{self.folder}/arrivals")
        entries = stream.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"), F.max(best_document()).alias("best"))

        def save(changed: DataFrame, batch: int) -> None:
            changed.write.mode("overwrite").parquet(f"{self.folder}/entries/batch={batch}")

        with _disk_backed_state(self.spark):
            query = (entries.writeStream.outputMode("update").foreachBatch(save).trigger(availableNow=True)
                     .option("checkpointLocation", f"{self.folder}/progress").start())
        query.awaitTermination()

    def _arrivals(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/arrivals")

    def entries(self) -> DataFrame:
        """One row per digest: copies so far and the best document. Both only ever grow, so the
        newest of several saved versions is their maximum."""
        return (self.spark.read.schema(ENTRY_SCHEMA).parquet(f"{self.folder}/entries")
                .groupBy("digest").agg(F.max("copies").alias("copies"), F.max("best").alias("best")))

    def groups(self) -> DataFrame:
        """One row per document taken in: doc_id, digest, keep_id, group_size, kept, locator.

        Of equal texts the one with the most characters stays, then the smallest id; of repeated
        rows with one id, a single row stays.
        """
        saved = f"{self.folder}/groups/{uuid.uuid4().hex[:12]}"
        (self._arrivals().select("doc_id", "digest", "locator").join(self.entries(), "digest")
         .select("doc_id", "digest", *self._verdict("copies"), "locator").write.parquet(saved))
        found = self.spark.read.parquet(saved)
        clashes = self._clashes(found)
        if clashes.isEmpty():
            return found
        return found.join(clashes, "digest", "left_anti").unionByName(self._by_content(clashes))

    def kept_documents(self) -> DataFrame:
        """The documents that stay, with all their columns."""
        kept = self.groups().where("kept").select("locator")
        return self._arrivals().select("document", "locator").join(kept, "locator", "left_semi").select("document.*")

    @staticmethod
    def _verdict(size: str) -> list[Column]:
        return [F.col("best.doc_id").alias("keep_id"), F.col(size).alias("group_size"),
                (F.col("locator") == F.col("best.locator")).alias("kept")]

    def _clashes(self, found: DataFrame) -> DataFrame:
        """Digests that more than one content has: the bytes behind every hit are compared."""
        hits = found.where("group_size > 1").select("locator", "digest")
        contents = self._arrivals().select("locator", stripped(F.col("document.text")).alias("content"))
        return (hits.join(contents, "locator").groupBy("digest")
                .agg(F.min("content").alias("low"), F.max("content").alias("high"))
                .where("low <> high").select("digest"))

    def _by_content(self, clashes: DataFrame) -> DataFrame:
        """The groups of clashing digests, told apart by their whole contents."""
        rows = (self._arrivals().join(clashes, "digest", "left_semi")
                .withColumn("content", stripped(F.col("document.text"))))
        exact = rows.groupBy("digest", "content").agg(F.count(F.lit(1)).alias("copies"), F.max(best_document()).alias("best"))
        return rows.join(exact, ["digest", "content"]).select("doc_id", "digest", *self._verdict("copies"), "locator")


def registry_of(documents: DataFrame) -> ContentRegistry:
    """A fresh registry holding one table."""
    spark = documents.sparkSession
    registry = ContentRegistry(spark, scratch_path(spark, "contents"))
    registry.add(documents, load="0")
    return registry


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document stands for each text of ``documents``, the size of its group, and its digest."""
    groups = registry_of(read_table(spark, root, "documents", ["doc_id", "text"])).groups()
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


#: The same groups stated in SQL over the documents table.
DOCUMENT_COPIES_SQL = r"""
WITH d AS (SELECT doc_id, length(coalesce(text, '')) n,
                  regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g') content FROM documents)
SELECT doc_id, first_value(doc_id) OVER w keep_id, count(*) OVER (PARTITION BY content) group_size,
       row_number() OVER w = 1 kept, sha256(content) text_sha256
FROM d WINDOW w AS (PARTITION BY content ORDER BY n DESC, doc_id)
"""
