"""Exact de-duplication of texts as a stream with lasting state.

Each document's digest, id and place are landed as a small table and
streamed through an aggregation whose state lies on disk (RocksDB) and never
expires: one entry per digest with its largest id, where that document can
be found, and the number of copies.  Documents that share an entry are then
compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import documents, fold_ascii, landed, staged
from tidemark.session import new_run_folder

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Commits upload what changed, and many small stores take no disk ahead of need.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # All stores of an executor share this much memory, however many partitions there are.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
}


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def with_place(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with the file each row lies in, empty where Spark cannot tell."""
    rows = docs.select("doc_id", "text")
    try:
        return rows.withColumn("located_in", F.input_file_name())
    except AnalysisException:
        return rows.withColumn("located_in", F.lit(""))


def remember(spark: SparkSession, arrivals: str, state: str) -> DataFrame:
    """Stream the digests landed in ``arrivals`` into the state at ``state`` and return its entries.

    A later call with the same two folders takes in only newly landed files.
    """
    session = spark.newSession()
    for key, value in STATE_STORE.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    entries = (
        session.readStream.schema("doc_id long, digest string, located_in string")
        .parquet(arrivals)
        .groupBy("digest")
        .agg(F.max(F.struct("doc_id", "located_in")).alias("keeper"), F.count("*").alias("copies"))
    )
    write = entries.writeStream.format("noop").outputMode("update").trigger(availableNow=True)
    write.option("checkpointLocation", state).start().awaitTermination()
    held = spark.read.format("statestore").load(state)
    return held.select(
        "key.digest",
        F.col("value.max.doc_id").alias("keep_id"),
        F.col("value.max.located_in").alias("located_in"),
        F.col("value.count").alias("group_size"),
    )


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, ``digest``, ``keep_id``, ``located_in`` and ``group_size``.

    Texts are equal when identical after lower-casing A-Z; a null text counts
    as empty.  ``keep_id`` is the largest ``doc_id`` of the group, and
    ``located_in`` the file it was read from (empty if ``docs`` joins or unites
    several sources).
    Rows that repeat a ``doc_id`` count as copies and get the same result; a
    group without ids has a null ``keep_id``.  Should different texts share a
    digest, their rows are grouped by the texts themselves.
    """
    spark = docs.sparkSession
    content = fold_ascii(F.coalesce(F.col("text").cast("string"), F.lit("")))
    texts = with_place(docs).select(F.col("doc_id").cast("long"), content.alias("content"), "located_in").withColumn("digest", digest(F.col("content")))
    arrivals = landed(texts.select("doc_id", "digest", "located_in"), "digests")
    rows = spark.read.schema("doc_id long, digest string").parquet(arrivals)
    if rows.isEmpty():
        return rows.selectExpr("doc_id", "digest", "doc_id as keep_id", "digest as located_in", "1L as group_size")
    decided = staged(rows.join(remember(spark, arrivals, new_run_folder(spark, "digest-state")), "digest", "left"), "decided")

    hits = decided.where("group_size > 1").select("doc_id", "digest").distinct()
    compared = texts.join(hits, ["doc_id", "digest"], "left_semi").groupBy("digest", "content")
    mixed = staged(compared.agg(F.lit(1)).groupBy("digest").count().where("count > 1").select("digest"), "mixed-digests")
    columns = ["doc_id", "digest", "keep_id", "located_in", "group_size"]
    if mixed.isEmpty():
        return decided.select(columns)
    again = texts.join(mixed, "digest", "left_semi")
    groups = again.groupBy("digest", "content").agg(F.max(F.struct("doc_id", "located_in")).alias("keeper"), F.count("*").alias("group_size"))
    parted = again.select("doc_id", "digest", "content").join(groups, ["digest", "content"]).select("doc_id", "digest", F.col("keeper.doc_id").alias("keep_id"), "keeper.located_in", "group_size")
    return decided.join(mixed, "digest", "left_anti").select(columns).unionByName(parted)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of equal texts and whether it is the one to keep."""
    groups = exact_duplicates(documents(spark, folder)).withColumnRenamed("digest", "text_sha256")
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
