"""Message topics: Kafka when a broker is given, otherwise a folder of Parquet messages.

A topic dump has the columns of a Kafka source row: ``topic, partition, offset,
timestamp, key, value``. Jobs read topics as batch or streaming DataFrames with those
columns, so the same transform runs on a live broker and on stored topic data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from tidepool.sources.sinks import append_table, hadoop_is_file

TOPIC_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("key", StringType()),
    StructField("value", StringType()),
])


@dataclass
class TopicSource:
    """Where messages come from: ``servers`` for Kafka, else ``path`` of stored messages."""

    path: str | None = None
    servers: str | None = None
    options: dict[str, str] = field(default_factory=dict)


def _stream_path(spark: SparkSession, path: str) -> str:
    # A file stream source lists a directory or a glob; a single stored file is given as
    # a one-character glob of itself.
    if hadoop_is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_topic(spark: SparkSession, source: TopicSource, topic: str) -> DataFrame:
    """All messages of a topic as a batch DataFrame (earliest to latest offset)."""
    if source.servers:
        raw = (spark.read.format("kafka").option("kafka.bootstrap.servers", source.servers)
               .option("subscribe", topic).option("startingOffsets", "earliest")
               .options(**source.options).load())
        return raw.select("topic", "partition", "offset", "timestamp",
                          F.col("key").cast("string"), F.col("value").cast("string"))
    return spark.read.schema(TOPIC_SCHEMA).parquet(source.path).where(F.col("topic") == topic)


def stream_topic(spark: SparkSession, source: TopicSource, topic: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic as a streaming DataFrame, starting at the earliest offset.

    With Kafka, progress is tracked in the query's checkpoint, so a restarted query
    continues after the last committed offsets. Stored messages stream file by file.
    """
    if source.servers:
        raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", source.servers)
               .option("subscribe", topic).option("startingOffsets", "earliest")
               .options(**source.options).load())
        return raw.select("topic", "partition", "offset", "timestamp",
                          F.col("key").cast("string"), F.col("value").cast("string"))
    return stream_messages(spark, source, max_files_per_trigger).where(F.col("topic") == topic)


def stream_messages(spark: SparkSession, source: TopicSource, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored messages of all topics as a stream, file by file, however old a file is."""
    # By default a stream skips new files that are a week older than the newest one it has seen.
    reader = spark.readStream.schema(TOPIC_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_path(spark, source.path))


@dataclass
class TopicSink:
    """Where messages go: ``servers`` for Kafka, else ``path`` of a message folder."""

    topic: str
    path: str | None = None
    servers: str | None = None


def publish(df: DataFrame, sink: TopicSink) -> None:
    """Publish the ``value`` column (and ``key`` when present) of a batch DataFrame.

    Messages without a ``key`` column are published without keys.
    """
    msgs = df.select(*(["key"] if "key" in df.columns else []), F.col("value").cast("string"))
    if sink.servers:
        (msgs.write.format("kafka").option("kafka.bootstrap.servers", sink.servers)
         .option("topic", sink.topic).save())
    else:
        append_table(msgs.withColumn("topic", F.lit(sink.topic)), sink.path)
