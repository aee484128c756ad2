"""Sessions, stay merging, turning points, date segments and global ranks on small built rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidepool.operators import sequences as S


def _ts(s):
    return dt.datetime.fromisoformat(s)


def _clicks(spark, times, user=1):
    rows = [(user, _ts(t)) for t in times]
    return spark.createDataFrame(rows, "user_id long, click_time timestamp")


def test_sessions_split_at_a_long_gap(spark):
    times = ["2024-03-01 08:20:00", "2024-03-01 08:23:00", "2024-03-01 08:24:00", "2024-03-01 08:40:00",
             "2024-03-01 09:30:00", "2024-03-01 09:33:00", "2024-03-01 09:36:00", "2024-03-01 09:37:00",
             "2024-03-01 09:40:00", "2024-03-01 09:41:00"]
    stats = S.session_stats(_clicks(spark, times)).orderBy("session_no").collect()
    assert [(r.session_no, r.duration_minutes, r.steps) for r in stats] == [(1, 20.0, 4), (2, 11.0, 6)]


@pytest.mark.parametrize("bucket", [1, 7, 60, 24 * 60])
def test_gap_edges_and_bucket_independence(spark, bucket):
    base = dt.datetime(2024, 3, 1, 23, 50)
    offsets = [0, 29 * 60 + 59, 29 * 60 + 59, 30 * 60, 30 * 60 + 1, 2 * 3600]
    times, t = [], base
    for o in offsets:
        t = t + dt.timedelta(seconds=o)
        times.append(t)
    df = spark.createDataFrame([(7, x) for x in times] + [(7, times[2])], "user_id long, click_time timestamp")
    got = sorted((r.click_time, r.session_no) for r in S.sessionize(df, bucket_minutes=bucket).collect())
    want_no = [1, 1, 1, 2, 3, 4]
    want = sorted([(x, n) for x, n in zip(times, want_no)] + [(times[2], 1)])
    assert got == want


def test_split_on_equal_false_joins_exact_gap(spark):
    df = _clicks(spark, ["2024-03-01 10:00:00", "2024-03-01 10:30:00", "2024-03-01 11:00:01"])
    got = [r.session_no for r in S.sessionize(df, split_on_equal=False).orderBy("click_time").collect()]
    assert got == [1, 1, 2]


def _merge_by_loop(rows):
    out = []
    groups = {}
    for u, loc, h, m in rows:
        groups.setdefault((u, loc), []).append((h, m))
    for (u, loc), stays in groups.items():
        stays.sort()
        s, total = stays[0]
        for h, m in stays[1:]:
            if s * 60 + total >= h * 60:
                total += m
            else:
                out.append((u, loc, s, total))
                s, total = h, m
        out.append((u, loc, s, total))
    return sorted(out)


def test_merge_stays_sample(spark):
    rows = [(1, "A", 8, 60), (1, "A", 9, 60), (1, "A", 10, 60), (1, "A", 11, 80)]
    df = spark.createDataFrame(rows, "user_id long, location string, start_hour int, minutes int")
    got = sorted(tuple(r) for r in S.merge_stays(df).collect())
    assert got == [(1, "A", 8, 260)] == _merge_by_loop(rows)


def test_merge_stays_equals_sequential_loop(spark):
    rng = random.Random(3)
    rows = [(rng.randint(1, 5), rng.choice("AB"), rng.randint(0, 23), rng.choice([15, 30, 60, 120, 240]))
            for _ in range(600)]
    rows += rows[:40]  # repeated rows are separate stays
    df = spark.createDataFrame(rows, "user_id long, location string, start_hour int, minutes int")
    got = sorted(tuple(r) for r in S.merge_stays(df).collect())
    assert got == _merge_by_loop(rows)


def test_peaks_and_troughs_follow_time_of_day(spark):
    rows = [("s", dt.date(2024, 3, 1), t, p) for t, p in
            [("9:35", 10.0), ("9:40", 11.0), ("9:45", 10.5), ("9:50", 10.5), ("9:55", 12.0), ("10:00", 11.0),
             ("14:55", 13.0), ("10:05", 9.0)]]
    rows.append(rows[1])
    df = spark.createDataFrame(rows, "id string, trade_date date, time string, price double")
    got = sorted((r.time, r.feature) for r in S.peaks_troughs(df).collect())
    assert got == [("10:05", "min"), ("9:40", "max"), ("9:55", "max")]


def test_date_segments_sample(spark):
    d = dt.date.fromisoformat
    rows = [(1, d("2019-03-04"), d("2020-02-03")), (2, d("2020-04-05"), d("2020-08-04")),
            (3, d("2019-10-09"), d("2020-06-11"))]
    df = spark.createDataFrame(rows, "id int, s date, e date")
    got = sorted(tuple(r) for r in S.date_segments(df, "s", "e").collect())
    dates = sorted(x for _, a, b in rows for x in (a, b))
    want = sorted(zip(dates, dates[1:] + dates[-1:]))
    assert got == want and len(got) == 6


def test_date_segments_repeated_dates(spark):
    d = dt.date(2024, 1, 1)
    rows = [(i, d, d + dt.timedelta(days=i % 2)) for i in range(5)]
    got = sorted(tuple(r) for r in S.date_segments(spark.createDataFrame(rows, "id int, s date, e date"),
                                                    "s", "e").collect())
    dates = sorted(x for _, a, b in rows for x in (a, b))
    assert got == sorted(zip(dates, dates[1:] + dates[-1:]))


def test_repeat_rows_spreads_large_counts(spark):
    df = spark.createDataFrame([("a", 250_003), ("b", 1), ("c", 100_000)], "k string, n long")
    got = {r.k: r.c for r in S.repeat_rows(df, "n", chunk=100_000).groupBy("k").agg(F.count("*").alias("c")).collect()}
    assert got == {"a": 250_003, "b": 1, "c": 100_000}


def test_global_rank_with_a_hot_value(spark):
    rng = random.Random(5)
    vals = [7] * 3000 + [rng.randint(-10**12, 10**12) for _ in range(4000)] + [-(2**63), 2**63 - 1]
    df = spark.createDataFrame([(v,) for v in vals], "value long")
    got = [tuple(r) for r in S.global_rank(df).orderBy("rank").collect()]
    assert [r for r, _ in got] == list(range(1, len(vals) + 1))
    assert [v for _, v in got] == sorted(vals)
