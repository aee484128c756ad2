"""Exact deduplication as a stateful stream.

The stream keeps one state entry per distinct text, in RocksDB on disk and without expiry:
the text's digest, the identifier of the document that stays, where that document's content
lies, and how many documents carried the text. A later run with the same state folder only
reads files that are new. Documents that hit an entry are compared with the kept content
byte by byte before they count as copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import fresh_dir
from tidepool.sources.sinks import materialize

COPIES = 1000  # copies of one text that one task compares, on average
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Otherwise every state partition reserves several megabytes of disk, however small it is.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def _content(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def _locator() -> Column:
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def update_state(spark: SparkSession, path: str, state_dir: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Stream the Parquet files at ``path`` that are new since the last call into the state.

    Returns the whole state: ``text_sha256``, ``keep_id``, ``keep_at`` (file and row) and
    ``group_size``. Copies are merged inside each task before they are shuffled, so a text
    with very many copies costs one row a task. ``spark.sql.shuffle.partitions`` of the first
    call fixes the number of state partitions.
    """
    schema = spark.read.parquet(path).select(key, text).schema
    # A pattern, here one that only the path itself matches, lets one file be streamed as well as a folder.
    pattern = f"{path.rstrip('/')[:-1]}[{path.rstrip('/')[-1]}]"
    # By default a stream skips new files that are a week older than the newest one it has seen.
    rows = spark.readStream.schema(schema).option("maxFileAge", "36500d").parquet(pattern)
    entries = (rows.select(F.sha2(_content(text), 256).alias("text_sha256"),
                           F.struct(F.col(key).alias("id"), _locator().alias("at")).alias("keep"))
               .groupBy("text_sha256").agg(F.max("keep").alias("keep"), F.count("*").alias("group_size")))
    before = {k: spark.conf.get(k, None) for k in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        (entries.writeStream.outputMode("update").format("noop").option("checkpointLocation", state_dir)
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    state = spark.read.format("statestore").load(state_dir)
    return state.select("key.text_sha256", F.col("value.max.id").alias("keep_id"),
                        F.col("value.max.at").alias("keep_at"), F.col("value.count").alias("group_size"))


def dedup_exact(spark: SparkSession, path: str, key: str = "doc_id", text: str = "text",
                state_dir: str | None = None) -> DataFrame:
    """One row per document at ``path``: ``key``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when identical byte for byte; a null text counts as empty. Of equal
    texts the row with the largest ``key`` stays, of repeated rows the last by file and
    row; a null key is the smallest. An empty table yields no rows.
    """
    state = update_state(spark, path, state_dir or fresh_dir(spark, "dedup-state"), key, text)
    docs = spark.read.parquet(path).select(F.col(key).alias("id"), _content(text).alias("content"), _locator().alias("at"))
    docs = docs.withColumn("text_sha256", F.sha2("content", 256))
    shared = F.col("group_size") > 1
    # Only texts with copies are carried on; the others have nothing to be compared with.
    known = materialize(docs.join(state, "text_sha256").withColumn("content", F.when(shared, F.col("content"))), "known-texts")
    # The kept text is repeated for every part of its copies, so a text with very many is compared in many tasks.
    parts = F.ceil(F.col("group_size") / COPIES)
    originals = (known.where(shared & (F.col("at") == F.col("keep_at")))
                 .select("text_sha256", F.col("content").alias("original"),
                         F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part")))
    checked = known.withColumn("part", F.pmod(F.xxhash64("at"), parts)).join(originals, ["text_sha256", "part"], "left")
    same = F.coalesce(F.col("content") == F.col("original"), F.lit(True))
    return checked.select(F.col("id").alias(key), F.when(same, F.col("keep_id")).otherwise(F.col("id")).alias("keep_id"),
                          F.when(same, F.col("group_size")).otherwise(1).cast("long").alias("group_size"),
                          (~same | (F.col("at") == F.col("keep_at"))).alias("kept"), "text_sha256")
