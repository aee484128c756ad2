"""Device liveness as a stream: what matters about a device is kept in Spark's keyed state.

Heartbeats may come in any order and however late, so a device can't be followed with its last
time alone. Its state is compact and exact all the same: the time of the latest register, and the
runs of later times whose gaps stay below the timeout. A later event can only fill gaps, which
joins runs. A batch loads and stores the state of its own devices only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidepool.operators.devices import alive_flags, parse_heartbeats
from tidepool.sources.sinks import hadoop_path_exists

#: All times in microseconds; run ``i`` goes from ``starts[i]`` to ``ends[i]``.
STATE = "registered long, starts array<long>, ends array<long>, last_report long"
UNSEEN = (None, [], [], None)


def apply_events(state: tuple, times: np.ndarray, registers: np.ndarray, timeout: int) -> tuple:
    """A device's state after events at ``times``, of which ``registers`` are the register messages' times."""
    registered, starts, ends, last_report = state
    if len(registers):
        latest = int(registers.max())
        registered = latest if registered is None else max(registered, latest)
    starts, ends = np.append(np.array(starts, np.int64), times), np.append(np.array(ends, np.int64), times)
    if registered is not None:
        counts = ends >= registered
        starts, ends = np.maximum(starts[counts], registered), ends[counts]
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    opens = np.append(True, starts[1:] - reach[:-1] >= timeout)[:len(starts)]
    closes = np.append(opens[1:], True)[:len(starts)]
    newest = int(times.max())
    return (registered, starts[opens].tolist(), reach[closes].tolist(),
            newest if last_report is None else max(last_report, newest))


def follow_devices(messages: DataFrame, timeout_s: float = 5) -> DataFrame:
    """A stream of ``(device, last_report)`` for every batch's devices; the liveness itself is in the state."""
    timeout = int(round(timeout_s * 1_000_000))

    def update(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now = tuple(state.get) if state.exists else UNSEEN
        for chunk in chunks:  # a busy device's batch comes in several
            times = chunk["at"].to_numpy(np.int64)
            now = apply_events(now, times, times[(chunk["kind"] == "register").to_numpy()], timeout)
        state.update(now)
        yield pd.DataFrame({"device": [key[0]], "last_report": [now[3]]})

    events = parse_heartbeats(messages).select("device", "kind", F.unix_micros("report_ts").alias("at"))
    return events.groupBy("device").applyInPandasWithState(update, "device string, last_report long", STATE, "update",
                                                           GroupStateTimeout.NoTimeout)


def current_liveness(spark: SparkSession, checkpoint: str, timeout_s: float = 5) -> DataFrame:
    """``(device, last_seen, alive)`` from the state of the query with this checkpoint, judged at the latest report time."""
    if not hadoop_path_exists(spark, f"{checkpoint}/state"):
        return spark.createDataFrame([], "device string, last_seen timestamp, alive boolean")
    kept = spark.read.format("statestore").load(checkpoint).select("key.device", "value.groupState.*")
    registered = F.col("registered").isNotNull()
    devices = kept.select("device", F.when(registered, F.timestamp_micros(F.get("ends", F.lit(0)))).alias("last_seen"),
                          (registered & (F.size("ends") == 1)).alias("registered"))
    as_of = kept.agg(F.timestamp_micros(F.max("last_report"))).first()[0]
    return alive_flags(devices, as_of, timeout_s)
