"""Streaks, silent and lost members, calendar edge cases and versioned-dimension laws."""

import datetime as dt

from pyspark.sql import functions as F

from tidepool.operators import members as M
from tidepool.operators import scd as D

D0 = dt.date(2024, 4, 30)


def _clicks(spark, rows):
    data = [(u, dt.datetime.combine(d, dt.time(12))) for u, d in rows]
    return spark.createDataFrame(data, "user_id long, click_time timestamp")


def test_streaks_repeated_day_two_runs_and_clipping(spark):
    def days(*ds):
        return [D0 - dt.timedelta(days=x) for x in ds]

    rows = [(1, d) for d in days(0, 1, 2, 4, 5, 6)] + [(1, D0)]          # two runs of 3
    rows += [(2, d) for d in days(5, 6, 7, 8)]                           # clipped to 2 days: none
    rows += [(3, d) for d in days(4, 5, 6, 7)] + [(None, D0)]            # clipped to 3 days from as_of-6
    got = sorted(tuple(r) for r in M.active_streaks(_clicks(spark, rows), D0).collect())
    assert got == [(1, D0 - dt.timedelta(days=6), 3, D0), (1, D0 - dt.timedelta(days=2), 3, D0),
                   (3, D0 - dt.timedelta(days=6), 3, D0)]
    count = M.active_streak_count(M.active_streaks(_clicks(spark, rows), D0), D0).collect()
    assert [tuple(r) for r in count] == [(D0, 2)]


def test_streak_count_is_one_row_when_empty(spark):
    empty = spark.createDataFrame([], "user_id long, click_time timestamp")
    assert [tuple(r) for r in M.active_streak_count(M.active_streaks(empty, D0), D0).collect()] == [(D0, 0)]


def test_silent_and_lost_boundaries(spark):
    rows = [(1, D0 - dt.timedelta(days=7)), (2, D0 - dt.timedelta(days=6)), (3, D0 - dt.timedelta(days=30)),
            (4, D0 - dt.timedelta(days=31)), (5, D0 + dt.timedelta(days=1)), (4, D0 - dt.timedelta(days=40))]
    df = _clicks(spark, rows)
    assert M.silent_members(df, D0).collect()[0].silent_count == 2      # members 1 and 3
    assert M.silent_members(df, D0, cohort_only=True).collect()[0].silent_count == 1
    assert M.lost_members(df, D0).collect()[0].lost_count == 1          # member 4 only


SHOP = "shopid long, userid long, areaid int, shopname string, shoplevel tinyint, status tinyint, " \
       "createtime string, modifytime string, dt string"


def _snap(spark, rows):
    return spark.createDataFrame(rows, SHOP)


def test_scd_merge_rules_rerun_and_rollback(spark):
    base = [(1, 9, 10, "a", 1, 0, "2024-01-01 00:00:00", "2024-02-01 00:00:00", "2024-03-01"),
            (2, 9, 20, "b", 1, 0, "2024-01-05 00:00:00", None, "2024-03-01"),
            (3, 9, 30, "c", 1, 0, "2024-01-07 00:00:00", "2024-02-20 00:00:00", "2024-03-01")]
    day = [(1, 9, 11, "a2", 1, 0, "2024-01-01 00:00:00", "2024-03-01 10:00:00", "2024-03-02"),   # closes
           (2, 9, 21, "b2", 1, 0, "2024-01-05 00:00:00", "2024-01-02 00:00:00", "2024-03-02"),   # older: rejected
           (4, 9, 40, "d", 1, 0, "2024-03-01 08:00:00", None, "2024-03-02")]                     # new shop
    dim = D.scd2_init(_snap(spark, base))
    changes = D.latest_per_key(_snap(spark, day))
    merged, rejected = D.scd2_merge(dim, changes)
    again, _ = D.scd2_merge(merged, changes)
    rows = sorted((r.shopid, r.start_date, r.end_date, r.areaid) for r in merged.collect())
    assert rows == sorted(tuple(r) for r in ((r.shopid, r.start_date, r.end_date, r.areaid) for r in again.collect()))
    assert (1, dt.date(2024, 2, 1), dt.date(2024, 3, 1), 10) in rows
    assert (1, dt.date(2024, 3, 1), D.OPEN_END, 11) in rows
    assert (2, dt.date(2024, 1, 5), D.OPEN_END, 20) in rows
    assert [r.shopid for r in rejected.collect()] == [2]
    back = sorted((r.shopid, r.start_date, r.end_date) for r in D.scd2_rollback(merged, dt.date(2024, 2, 28)).collect())
    assert back == [(1, dt.date(2024, 2, 1), D.OPEN_END), (2, dt.date(2024, 1, 5), D.OPEN_END),
                    (3, dt.date(2024, 2, 20), D.OPEN_END)]


def test_day_by_day_merge_equals_one_pass(spark):
    rows = [(1, 9, 10, "a", 1, 0, "2024-01-01 00:00:00", "2024-02-01 00:00:00", "2024-03-01")]
    rows += [(1, 9, 10 + i, "a", 1, 0, "2024-01-01 00:00:00", m, f"2024-03-0{i + 1}")
             for i, m in enumerate(["2024-03-01 01:00:00", "2024-02-15 00:00:00", "2024-03-01 05:00:00",
                                    None, "2024-03-04 00:00:00"], start=1)]
    rows += [rows[-1]]
    snaps = _snap(spark, rows)
    dim = D.scd2_init(snaps.where(F.col("dt") == "2024-03-01"))
    for d in sorted({r[-1] for r in rows} - {"2024-03-01"}):
        dim, _ = D.scd2_merge(dim, D.latest_per_key(snaps.where(F.col("dt") == d)))
        dim = spark.createDataFrame(dim.collect(), dim.schema)
    one, _ = D.scd2_apply(D.scd2_init(snaps.where(F.col("dt") == "2024-03-01")),
                          D.latest_per_key(snaps.where(F.col("dt") > "2024-03-01"), load="dt"))
    def key(df):
        return sorted((r.shopid, r.start_date, r.end_date, r.areaid) for r in df.collect())

    assert key(dim) == key(one)
    versions = key(one)
    assert all(a[2] == b[1] for a, b in zip(versions, versions[1:]))
    assert versions[-1][2] == D.OPEN_END


def test_replay_resumes_and_keeps_each_day(spark, data_root):
    import os
    import tempfile

    from tidepool.plans import scd as PS

    base = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="replay-") + "/state"
    PS.replay(spark, base, through="2024-03-10", state_root=root)
    PS.replay(spark, base, state_root=root)
    cols = D.DIM_COLS

    def rows(df):
        return sorted((tuple(r) for r in df.select(*cols).collect()),
                      key=lambda t: tuple((v is None, str(v)) for v in t))

    assert rows(PS.replayed_state(spark, root, "2024-04-30")) == rows(PS.replayed_dimension(spark, base))
    days = sorted(n.split("=", 1)[1] for n in os.listdir(root) if n.startswith("day="))
    assert len(days) > 2
    day = days[len(days) // 2]
    mid = PS.replayed_state(spark, root, day)
    assert rows(mid) == rows(PS.replayed_dimension(spark, base, through=day))
    shops = spark.read.parquet(f"{base}/shop_snapshots.parquet")
    for day in days[1:6]:
        changed = shops.where(F.col("dt") == day).select("shopid").distinct().count()
        assert spark.read.schema("shopid long").parquet(f"{root}/day={day}/kind=open").count() == changed
    other = tempfile.mkdtemp(prefix="replay-") + "/state"
    for day in (days[9], days[12], days[3]):
        assert rows(PS.replay_further(spark, base, other, day)) == rows(PS.replayed_dimension(spark, base, through=day))
