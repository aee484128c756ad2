"""Edge cases on small built rows: liveness order rules, relay trailing fields, year filters."""

import datetime as dt

import numpy as np

from tidepool.operators import devices as DV
from tidepool.streaming.liveness import UNSEEN, apply_events
from tidepool.streaming.relay import redelimit

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def _events(spark, rows):
    # made-up devices and report times for the test
    data = [(d, k, T0 + dt.timedelta(seconds=s)) for d, k, s in rows]
    return spark.createDataFrame(data, "device string, kind string, report_ts timestamp")


ROWS = [
    ("a", "heartbeat", 0), ("a", "register", 1), ("a", "heartbeat", 5.9), ("a", "heartbeat", 10),
    ("b", "register", 0), ("b", "heartbeat", 5), ("b", "heartbeat", 6),
    ("c", "register", 0), ("c", "heartbeat", 3), ("c", "register", 20), ("c", "heartbeat", 24),
    ("d", "heartbeat", 1), ("d", "heartbeat", 2),
    ("e", "heartbeat", 20), ("e", "register", 20), ("e", "heartbeat", 24.999),
]
AS_OF = T0 + dt.timedelta(seconds=25)
WANT = {
    "a": (T0 + dt.timedelta(seconds=10), False),        # 1 -> 5.9 -> 10, then 15 s of silence
    "b": (T0, False),                                    # the heartbeat at 5 s comes too late: lapsed
    "c": (T0 + dt.timedelta(seconds=24), True),          # re-registered at 20
    "d": (None, False),                                  # never registered
    "e": (T0 + dt.timedelta(seconds=24.999), True),      # register first among equal times
}


def test_batch_liveness_rules(spark):
    got = {r.device: (r.last_seen, r.alive) for r in DV.heartbeat_liveness(_events(spark, ROWS), AS_OF).collect()}
    assert got == WANT


def test_device_state_in_any_arrival_order():
    def micros(seconds):
        return round(seconds * 1_000_000)

    for order in (ROWS, list(reversed(ROWS)), ROWS[1::2] + ROWS[::2]):
        for size in (1, 3, len(ROWS)):
            state = {}
            for i in range(0, len(order), size):
                for device in {r[0] for r in order[i:i + size]}:
                    own = [r for r in order[i:i + size] if r[0] == device]
                    state[device] = apply_events(state.get(device, UNSEEN), np.array([micros(r[2]) for r in own]),
                                                 np.array([micros(r[2]) for r in own if r[1] == "register"]), 5_000_000)
            for device, (registered, _, ends, _) in state.items():
                seen, alive = WANT[device]
                assert (None if registered is None else ends[0]) == (None if seen is None else micros((seen - T0).total_seconds()))
                assert (registered is not None and len(ends) == 1 and micros((AS_OF - T0).total_seconds()) - ends[0] < 5_000_000) == alive


def test_redelimit_drops_only_trailing_empty_fields(spark):
    msgs = spark.createDataFrame([(0, 1, "a,,b,,"), (0, 2, ",,"), (0, 3, "x"), (0, 4, ",a")],
                                 "partition int, offset long, value string")
    assert [r.value for r in redelimit(msgs).orderBy("offset").collect()] == ["a||b", "", "x", "|a"]
