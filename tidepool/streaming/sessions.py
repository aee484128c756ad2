"""Sessions of each user's actions by event time, from a stream whose messages may come late.

An action is on time if it reaches the broker within ``delay`` of happening, and never before it.
The watermark trails the latest action by that delay, so no session that an action on time could
still change is closed. Closed sessions are appended to a table and leave the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.sinks import hadoop_path_exists
from tidepool.streaming.actions import KEY, tag_actions

SESSIONS = "user_id long, session_start timestamp, session_end timestamp, events long"


def on_time(messages: DataFrame, delay: str = "24 hours") -> DataFrame:
    """The valid actions of ``messages``, with ``on_time`` telling whether they count."""
    oldest = F.col("timestamp") - F.expr(f"interval {delay}")
    return tag_actions(messages).where("reason is null").withColumn("on_time", F.col("act_time").between(oldest, F.col("timestamp")))


def sessions(actions: DataFrame, gap_minutes: int = 30, delay: str = "24 hours") -> DataFrame:
    """A stream of closed sessions; a pause of ``gap_minutes`` or more opens a new one. Repeated actions count once."""
    # Session windows that touch are merged, so they end just before the gap is over.
    window = F.session_window("act_time", f"{gap_minutes * 60_000_000 - 1} microseconds")
    return (actions.withWatermark("act_time", delay).dropDuplicates(KEY).groupBy("user_id", window)
            .agg(F.min("act_time").alias("session_start"), F.max("act_time").alias("session_end"), F.count("*").alias("events"))
            .select("user_id", "session_start", "session_end", "events"))


def all_sessions(spark: SparkSession, closed: str, checkpoint: str) -> DataFrame:
    """The closed sessions in the table ``closed`` and the open ones in the state of the query with this checkpoint."""
    none = spark.createDataFrame([], SESSIONS)
    # Spark numbers the stateful steps from the result backwards: 0 holds the sessions, 1 the actions seen.
    state = (spark.read.format("statestore").option("operatorId", 0).load(checkpoint).select(
        "key.user_id", F.col("value.min").alias("session_start"), F.col("value.max").alias("session_end"),
        F.col("value.count").alias("events")) if hadoop_path_exists(spark, f"{checkpoint}/state") else none)
    done = spark.read.schema(SESSIONS).parquet(closed) if hadoop_path_exists(spark, f"{closed}/_spark_metadata") else none
    return done.unionByName(state)
