"""User-action stream: JSON actions into a day-partitioned table, running counts and sessions.

Spark's state store remembers which actions have been seen, and for the counts also which users
acted on a day, so a batch reads nothing but its own messages. A redelivered message (the same
action at a later offset) is dropped however late it comes. Each batch writes its rows under its
own id, so a batch that is repeated after a failure replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from tidepool.sources.sinks import latest_batch_folder

ACTIONS = ("click", "job_collect", "cv_send", "cv_upload")
KEY = ["user_id", "act_time", "action", "job_code"]
EVENT_SCHEMA = StructType([
    StructField("user_id", LongType()), StructField("act_time", TimestampType()),
    StructField("action", StringType()), StructField("job_code", LongType()), StructField("dt", DateType()),
])
REJECT = ["topic", "partition", "offset", "value", "reason"]
COUNTS = "dt date, action string, events long, users long"


def parse_actions(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid actions ``(user_id, act_time, action, job_code, dt)`` and rejects with a reason."""
    tagged = tag_actions(messages)
    return (tagged.where("reason is null").select(*[f.name for f in EVENT_SCHEMA]),
            tagged.where("reason is not null").select(*REJECT))


def tag_actions(messages: DataFrame) -> DataFrame:
    """``messages`` with the fields of their action, and the ``reason`` why one is invalid (null if it is valid).

    The time is ``click_time``, else ``act_time``: ISO-8601 with milliseconds and ``Z``.
    Actions are trimmed and lower-cased and must be one of the four known ones.
    """
    m = F.from_json(F.col("value"), "user_id bigint, click_time string, act_time string, "
                                    "action string, job_code bigint")
    t = messages.withColumn("_m", m)
    when = F.coalesce(F.col("_m.click_time"), F.col("_m.act_time"))
    ts = F.try_to_timestamp(when, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"))
    action = F.lower(F.trim(F.col("_m.action")))
    reason = (F.when(F.col("_m").isNull(), F.lit("not json"))
              .when(F.col("_m.user_id").isNull(), F.lit("user_id is not an integer"))
              .when(F.col("_m.job_code").isNull(), F.lit("job_code is not an integer"))
              .when(ts.isNull(), F.lit("bad action time"))
              .when(~F.coalesce(action.isin(*ACTIONS), F.lit(False)), F.lit("unknown action")))
    return t.withColumns({"user_id": F.col("_m.user_id"), "act_time": ts, "action": action, "job_code": F.col("_m.job_code"),
                          "dt": F.to_date(ts), "reason": reason}).drop("_m")


def as_messages(events: DataFrame) -> DataFrame:
    """One JSON ``value`` per event, in the form that ``parse_actions`` reads."""
    at = F.date_format("act_time", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("act_time")
    return events.select(F.to_json(F.struct("user_id", at, "action", "job_code")).alias("value"))


def read_events(spark, path: str) -> DataFrame:
    return spark.read.schema(EVENT_SCHEMA).option("basePath", path).parquet(path).select(*[f.name for f in EVENT_SCHEMA])


def news(messages: DataFrame, with_users: bool = False) -> DataFrame:
    """What a stream of action messages says for the first time, one row each.

    ``kind`` tells valid actions (``event``), invalid messages (``reject``) and, ``with_users``, the users that did an
    action on a day (``user``). One state store on disk knows all three by their key columns.
    """
    names = ["kind", *[f.name for f in EVENT_SCHEMA], *REJECT]

    def row(kind: str, *columns: str) -> Column:
        return F.struct(F.lit(kind).alias("kind"), *[(F.col(n) if n in columns else F.lit(None).cast(types[n])).alias(n)
                                                     for n in names[1:]])

    tagged = tag_actions(messages)
    types = {f.name: f.dataType for f in tagged.schema}
    valid = F.array(row("event", *[f.name for f in EVENT_SCHEMA]), *[row("user", "user_id", "action", "dt")] * with_users)
    rows = tagged.select(F.inline(F.when(F.col("reason").isNull(), valid).otherwise(F.array(row("reject", *REJECT)))))
    return rows.dropDuplicates([n for n in names if n not in ("value", "reason")])


def total_counts(counts: DataFrame) -> DataFrame:
    """The sums of several counts per day and action, in one partition."""
    # With coalesce one task would make all partitions of the sum and hold the memory of each.
    return counts.groupBy("dt", "action").agg(F.sum("events").alias("events"), F.sum("users").alias("users")).repartition(1)


def ingest_batch_writer(target: str, quarantine: str, counts_root: str | None = None):
    """``foreachBatch`` function for a stream of ``news``.

    New actions go to ``target``, partitioned by day and batch, invalid messages to ``quarantine``. With ``counts_root``
    the counts of the batch are added to those that the batch before left there.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            batch.where("kind = 'reject'").select(*REJECT).write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
            # The hint lets Spark give a busy day several tasks and put quiet days together.
            (batch.where("kind = 'event'").select(*[f.name for f in EVENT_SCHEMA], F.lit(batch_id).cast("long").alias("batch_id"))
             .hint("rebalance", "dt").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("dt", "batch_id").parquet(target))
            if counts_root:
                counts = (batch.where("kind != 'reject'").groupBy("dt", "action")
                          .agg(F.count_if(F.col("kind") == "event").alias("events"), F.count_if(F.col("kind") == "user").alias("users")))
                before = latest_batch_folder(spark, counts_root, below=batch_id)
                if before:
                    counts = counts.unionByName(spark.read.schema(counts.schema).parquet(before))
                total_counts(counts).write.mode("overwrite").parquet(f"{counts_root}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return write


def action_counts(events: DataFrame) -> DataFrame:
    """Events and distinct users per day and action."""
    return events.groupBy("dt", "action").agg(F.count("*").alias("events"),
                                              F.count_distinct("user_id").alias("users"))
