"""Stream jobs over the stored message topics of ``topic_records``, plus device liveness in batch.

Each stream job reads its topic from the earliest offset, drains it with an
available-now trigger into its sink and returns what the sink holds. Pointed at a
broker (``TopicSource(servers=...)``) and given a processing-time trigger, the same
writers run as long-lived services.

A job keeps its sink, state, rejects and checkpoint under one ``root``. Called again with
the same ``root`` it continues after the last committed batch and returns the whole result;
without one, each call starts afresh in a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import devices as DV
from tidepool.operators import members as M
from tidepool.plans._common import output_dir, table
from tidepool.session import ensure_utc
from tidepool.sources.sinks import hadoop_path_exists, latest_batch_folder
from tidepool.sources.tables import read_table
from tidepool.sources.topics import TopicSink, TopicSource, publish, stream_messages, stream_topic
from tidepool.streaming import actions as A
from tidepool.streaming import friends as FR
from tidepool.streaming import liveness as LV
from tidepool.streaming import relay as R
from tidepool.streaming import sessions as SE
from tidepool.streaming import vehicles as VH
from tidepool.streaming.runner import run_until_drained, state_on_disk


def _topics(base_dir: str) -> TopicSource:
    return TopicSource(path=f"{base_dir.rstrip('/')}/topic_records.parquet")


def stream_redelimit(spark: SparkSession, base_dir: str, source: TopicSource | None = None,
                     sink: TopicSink | None = None, root: str | None = None) -> DataFrame:
    """Relay ``relay_in`` to an output topic with trailing empty fields dropped and pipes for commas.

    Returns the stored output messages; a broker's topic is written but not read back.
    """
    ensure_utc(spark)
    root = root or output_dir(spark, "relay")
    out = sink or TopicSink("relay_out", path=f"{root}/topic")
    msgs = stream_topic(spark, source or _topics(base_dir), "relay_in")
    run_until_drained(R.relay_writer(msgs, out), f"{root}/checkpoint")
    relayed = "partition int, offset long, value string"
    if out.servers or not hadoop_path_exists(spark, out.path):
        return spark.createDataFrame([], relayed)
    return spark.read.schema(relayed).parquet(out.path)


def stream_vehicle_positions(spark: SparkSession, base_dir: str, source: TopicSource | None = None,
                             root: str | None = None) -> DataFrame:
    """Append ``(partition, offset, deploy_num, plate_num, lglat)`` of valid bus messages to a table.

    The table here is a Parquet folder with one partition per batch; ``VH.JdbcTable``
    gives the same replace-per-batch behaviour on a database reached over JDBC.
    """
    ensure_utc(spark)
    root = root or output_dir(spark, "vehicle_positions")
    target = VH.FolderTable(f"{root}/table")
    msgs = stream_topic(spark, source or _topics(base_dir), "bus_info")
    writer = msgs.writeStream.foreachBatch(VH.positions_batch_writer(target, f"{root}/rejects"))
    run_until_drained(writer, f"{root}/checkpoint")
    columns = "partition int, offset long, deploy_num string, plate_num string, lglat string"
    if not hadoop_path_exists(spark, target.path):
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(f"{target.path}/batch_id=*")


def _ingest_actions(spark: SparkSession, base_dir: str, root: str, source: TopicSource | None, counts: str | None = None) -> None:
    """Drain the action topic into ``<root>/events``, and keep the table ``counts`` current if it is given."""
    rows = A.news(stream_topic(spark, source or _topics(base_dir), "user_actions"), with_users=counts is not None)
    with state_on_disk(spark):
        run_until_drained(rows.writeStream.foreachBatch(A.ingest_batch_writer(f"{root}/events", f"{root}/rejects", counts)),
                          f"{root}/checkpoint")


def ingest_action_events(spark: SparkSession, base_dir: str, source: TopicSource | None = None,
                         root: str | None = None) -> DataFrame:
    """User actions parsed into a day-partitioned table, each distinct action once."""
    ensure_utc(spark)
    root = root or output_dir(spark, "user_actions")
    _ingest_actions(spark, base_dir, root, source)
    if not hadoop_path_exists(spark, f"{root}/events"):
        return spark.createDataFrame([], A.EVENT_SCHEMA)
    return A.read_events(spark, f"{root}/events")


def action_counts_stream(spark: SparkSession, base_dir: str, source: TopicSource | None = None,
                         root: str | None = None) -> DataFrame:
    """Running events and distinct users per day and action, brought up to date by every batch of the ingest."""
    ensure_utc(spark)
    root = root or output_dir(spark, "action_counts")
    _ingest_actions(spark, base_dir, root, source, f"{root}/counts")
    latest = latest_batch_folder(spark, f"{root}/counts")
    return spark.read.schema(A.COUNTS).parquet(latest) if latest else spark.createDataFrame([], A.COUNTS)


def session_windows_stream(spark: SparkSession, base_dir: str, source: TopicSource | None = None,
                           root: str | None = None) -> DataFrame:
    """Sessions of each user's actions, split at pauses of 30 minutes; actions over a day late are set aside."""
    ensure_utc(spark)
    root = root or output_dir(spark, "action_sessions")

    def actions() -> DataFrame:
        return SE.on_time(stream_topic(spark, source or _topics(base_dir), "user_actions"))

    late = actions().where("not on_time").select("topic", "partition", "offset", "timestamp", "value")
    run_until_drained(late.writeStream.format("parquet").option("path", f"{root}/late"), f"{root}/late-checkpoint")
    closed = SE.sessions(actions().where("on_time")).writeStream.format("parquet").option("path", f"{root}/closed")
    with state_on_disk(spark):
        run_until_drained(closed, f"{root}/checkpoint")
    return SE.all_sessions(spark, f"{root}/closed", f"{root}/checkpoint")


def heartbeat_liveness(spark: SparkSession, base_dir: str, timeout_s: float = 5) -> DataFrame:
    """Last-seen time and alive flag per device, judged at the latest report time."""
    msgs = table(spark, base_dir, "topic_records").where(F.col("topic") == "device_heartbeat")
    return DV.heartbeat_liveness(DV.parse_heartbeats(msgs), None, timeout_s)


def stream_liveness(spark: SparkSession, base_dir: str, timeout_s: float = 5,
                    source: TopicSource | None = None, root: str | None = None) -> DataFrame:
    """Device liveness kept current from the heartbeat topic as a stream."""
    ensure_utc(spark)
    root = root or output_dir(spark, "liveness")
    checkpoint = f"{root}/checkpoint"
    msgs = stream_topic(spark, source or _topics(base_dir), "device_heartbeat")
    with state_on_disk(spark):
        run_until_drained(LV.follow_devices(msgs, timeout_s).writeStream.outputMode("update").format("noop"), checkpoint)
        return LV.current_liveness(spark, checkpoint, timeout_s)


def unfriend_stream(spark: SparkSession, base_dir: str, source: TopicSource | None = None,
                    root: str | None = None) -> DataFrame:
    """Friend edges after applying the delete topic as a stream; each batch stores its requests only."""
    ensure_utc(spark)
    edges = read_table(spark, base_dir, "friend_edges")
    start = f"{base_dir.rstrip('/')}/friend_edges.parquet"
    root = root or output_dir(spark, "unfriend")
    versions = f"{root}/edges"
    msgs = stream_topic(spark, source or _topics(base_dir), "friend_delete")
    writer = msgs.writeStream.foreachBatch(FR.unfriend_batch_writer(start, versions, edges.schema))
    run_until_drained(writer, f"{root}/checkpoint")
    return FR.current_edges(spark, start, versions, edges.schema)


def stream_batch_counts(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Messages of each topic in every batch of the stream: ``(batch_id, topic, messages)``.

    A batch's counts are stored under its id, so a repeated batch replaces its own.
    """
    ensure_utc(spark)
    root = root or output_dir(spark, "batch_counts")

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("topic").agg(F.count("*").alias("messages"))
         .select(F.lit(batch_id).cast("long").alias("batch_id"), "topic", "messages")
         .write.mode("overwrite").parquet(f"{root}/counts/batch={batch_id}"))

    run_until_drained(stream_messages(spark, _topics(base_dir)).writeStream.foreachBatch(write), f"{root}/checkpoint")
    counts = "batch_id long, topic string, messages long"
    if not hadoop_path_exists(spark, f"{root}/counts"):
        return spark.createDataFrame([], counts)
    return spark.read.schema(counts).parquet(f"{root}/counts/batch=*")


def topic_offset_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unbroken offset ranges per topic partition; lost messages show as gaps between them."""
    return DV.offset_ranges(table(spark, base_dir, "topic_records"))


def vehicle_latest_positions(spark: SparkSession, base_dir: str, source: TopicSource | None = None,
                             root: str | None = None) -> DataFrame:
    """The latest reported position of each vehicle, kept current from the bus topic."""
    ensure_utc(spark)
    root = root or output_dir(spark, "latest_positions")
    msgs = stream_topic(spark, source or _topics(base_dir), "bus_info")
    run_until_drained(msgs.writeStream.foreachBatch(VH.latest_positions_writer(f"{root}/table", f"{root}/rejects")),
                      f"{root}/checkpoint")
    columns = "plate_num string, reported_at timestamp, lglat string, deploy_num string"
    latest = latest_batch_folder(spark, f"{root}/table")
    return spark.read.schema(columns).parquet(latest) if latest else spark.createDataFrame([], columns)


def action_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Members who click a job, then collect one, then send a CV."""
    return M.action_funnel(ingest_action_events(spark, base_dir), ("click", "job_collect", "cv_send"))


def publish_action_events(spark: SparkSession, base_dir: str, sink: TopicSink | None = None) -> DataFrame:
    """The cleaned user actions as uniform JSON messages, published without keys."""
    messages = A.as_messages(ingest_action_events(spark, base_dir))
    publish(messages, sink or TopicSink("clean_actions", path=output_dir(spark, "clean_actions_topic")))
    return messages
