"""Device liveness from register and heartbeat messages.

Rules, per device in event-time order (a register first among equal times): a register
marks the device registered and sets its last-seen time; a heartbeat while registered
sets last-seen when it comes less than the timeout after it, and otherwise the
registration lapses and the heartbeat is ignored; a heartbeat while unregistered is
ignored. A device is alive when registered and the report time is less than the timeout
after its last-seen time.

Only the chain of events from a device's latest register onwards decides the result:
last-seen is the last time before the chain's first gap of at least the timeout, and the
device stays registered exactly when the chain has no such gap. So the job needs, per
device, the latest register, the distinct times after it and each time's predecessor,
which is computed in time buckets so a very busy device is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.sequences import previous_time

KINDS = ("register", "heartbeat")


def parse_heartbeats(messages: DataFrame) -> DataFrame:
    """``(device, kind, report_ts)`` from JSON messages; unparsable or unknown kinds dropped."""
    parsed = F.from_json(F.col("value"), "device string, kind string, report_time bigint")
    ev = messages.select(parsed.alias("_m")).select(
        F.col("_m.device").alias("device"), F.lower(F.col("_m.kind")).alias("kind"),
        F.col("_m.report_time").alias("_ms"))
    ev = ev.where(F.col("device").isNotNull() & F.col("kind").isin(*KINDS) & F.col("_ms").isNotNull())
    return ev.select("device", "kind", F.timestamp_millis("_ms").alias("report_ts"))


def latest_report(events: DataFrame):
    """The largest report time of the events (a single value, or None when there are none)."""
    return events.agg(F.max("report_ts")).collect()[0][0]


def liveness_state(events: DataFrame, timeout_s: float = 5) -> DataFrame:
    """Per device: ``last_seen`` (null if never registered), ``registered`` and ``last_report``.

    ``events`` are the device's events to take into account (already cut at the report
    time of interest); identical events count once.
    """
    timeout = int(round(timeout_s * 1_000_000))
    ev = events.select("device", "kind", "report_ts").distinct()
    devices = ev.groupBy("device").agg(F.max("report_ts").alias("last_report"))
    reg = ev.where(F.col("kind") == "register").groupBy("device").agg(F.max("report_ts").alias("_reg"))
    chain = (ev.join(reg, "device").where(F.col("report_ts") >= F.col("_reg"))
             .select("device", "report_ts").distinct())
    linked = previous_time(chain, "device", "report_ts", name="_prev")
    gap = F.unix_micros(F.col("report_ts")) - F.unix_micros(F.col("_prev"))
    breaks = linked.where(F.col("_prev").isNotNull() & (gap >= timeout))
    first_break = breaks.groupBy("device").agg(F.min_by("_prev", "report_ts").alias("_before_break"))
    ends = chain.groupBy("device").agg(F.max("report_ts").alias("_last"))
    state = (reg.join(ends, "device").join(first_break, "device", "left")
             .select("device", F.coalesce("_before_break", "_last").alias("last_seen"),
                     F.col("_before_break").isNull().alias("registered")))
    return (devices.join(state, "device", "left")
            .select("device", "last_seen", F.coalesce("registered", F.lit(False)).alias("registered"),
                    "last_report"))


def alive_flags(state: DataFrame, as_of, timeout_s: float = 5) -> DataFrame:
    """``(device, last_seen, alive)`` from a liveness state, judged at ``as_of``."""
    timeout = int(round(timeout_s * 1_000_000))
    alive = F.col("registered") & ((F.unix_micros(F.lit(as_of)) - F.unix_micros(F.col("last_seen"))) < timeout)
    return state.select("device", "last_seen", F.coalesce(alive, F.lit(False)).alias("alive"))


def heartbeat_liveness(events: DataFrame, as_of=None, timeout_s: float = 5) -> DataFrame:
    """``(device, last_seen, alive)`` per device.

    ``as_of`` defaults to the largest report time; events after it are ignored.
    """
    if as_of is None:
        as_of = latest_report(events)
    if as_of is None:
        return events.select("device", F.lit(None).cast("timestamp").alias("last_seen"),
                             F.lit(False).alias("alive")).limit(0)
    cut = events.where(F.col("report_ts") <= F.lit(as_of))
    return alive_flags(liveness_state(cut, timeout_s), as_of, timeout_s)


def offset_ranges(messages: DataFrame, span: int = 100_000) -> DataFrame:
    """``(topic, partition, first_offset, last_offset, messages, missing_before)`` per unbroken range.

    Offsets are chained inside spans of ``span`` numbers first, which splits a busy partition
    over tasks; the spans' ranges, few unless many messages are lost, are then joined up.
    """
    part = ["topic", "partition"]
    chunk = F.floor(F.col("offset") / span)
    inside = Window.partitionBy(*part, "chunk").orderBy("offset")
    rows = messages.select(*part, "offset").withColumn("chunk", chunk)
    short = (rows.withColumn("run", F.col("offset") - F.row_number().over(inside)).groupBy(*part, "chunk", "run")
             .agg(F.min("offset").alias("first"), F.max("offset").alias("last")))
    along = Window.partitionBy(*part).orderBy("first")
    opened = short.withColumn("before", F.lag("last").over(along))
    opens = F.col("before").isNull() | (F.col("first") != F.col("before") + 1)
    joined = opened.withColumn("range", F.sum(opens.cast("int")).over(along))
    return joined.groupBy(*part, "range").agg(
        F.min("first").alias("first_offset"), F.max("last").alias("last_offset"),
        F.sum(F.col("last") - F.col("first") + 1).alias("messages"),
        F.coalesce(F.max(F.when(opens, F.col("first") - F.col("before") - 1)), F.lit(0)).cast("long").alias("missing_before")
    ).drop("range")
