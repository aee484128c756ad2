"""Topic-to-topic relay: trailing empty fields dropped, then commas turned into pipes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.sources.topics import TopicSink


def redelimit(messages: DataFrame) -> DataFrame:
    """``(partition, offset, value)`` with trailing commas removed and the rest made pipes.

    Inner empty fields stay: ``a,,b,,`` becomes ``a||b``.
    """
    trimmed = F.regexp_replace(F.col("value"), r",+\z", "")
    return messages.select("partition", "offset", F.translate(trimmed, ",", "|").alias("value"))


def relay_writer(messages: DataFrame, sink: TopicSink):
    """A stream writer publishing the relayed messages to ``sink``.

    With Kafka the values go to the output topic; otherwise to an exactly-once file sink
    whose commit log lets a restarted query skip batches it already wrote.
    """
    out = redelimit(messages)
    if sink.servers:
        return (out.select("value").writeStream.format("kafka")
                .option("kafka.bootstrap.servers", sink.servers).option("topic", sink.topic))
    return (out.withColumn("topic", F.lit(sink.topic))
            .writeStream.format("parquet").option("path", sink.path).outputMode("append"))
