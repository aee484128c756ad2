"""The nightly run equals the single reports over all loads so far, night after night."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidepool.operators import activity as A
from tidepool.operators import members as M
from tidepool.plans import nightly, scd

DAY = dt.date(2024, 4, 17)


def expected(spark, base, day):
    """Every figure from a full scan of the rows loaded by ``day``."""
    rows = {n: spark.read.parquet(f"{base}/{n}.parquet").where(F.col("dt") <= F.lit(str(day))) for n in nightly.LOADED}
    clicks, orders = rows["browse_log"], rows["trade_orders"].where("year(order_time) = 2024")
    counts = [rows[n].where(F.col("dt") == F.lit(str(day))).count() for n in ("browse_log", "trade_orders")]
    amounts = orders.groupBy("orderid").agg(F.max("paymoney").alias("a")).agg(F.count("*"), F.sum("a")).first()
    users = clicks.where(F.to_date("click_time") == F.lit(day)).agg(F.count_distinct("user_id")).first()[0]
    streaks = M.active_streak_count(M.active_streaks(clicks, day), day).first()[1]
    return (day, *counts, users, streaks, M.silent_members(clicks, day).first()[1], M.lost_members(clicks, day).first()[1],
            *amounts, scd.replayed_dimension(spark, base, through=str(day)).select("shopid").distinct().count())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_three_nights_and_a_rerun(spark, data_root, folder):
    base, root = os.path.join(data_root, folder), tempfile.mkdtemp(prefix="warehouse-")
    nights = [DAY, DAY + dt.timedelta(days=1), DAY + dt.timedelta(days=2), DAY + dt.timedelta(days=1)]
    for day in nights if folder == "sf0.001" else nights[:1]:
        assert [tuple(r) for r in nightly.nightly_run(spark, base, day, root).collect()] == [expected(spark, base, day)]
    history = spark.read.parquet(f"{root}/nightly_figures")
    assert history.count() == history.select("dt").distinct().count() == (3 if folder == "sf0.001" else 1)


def test_activity_writes_only_the_months_it_touches(spark):
    root = tempfile.mkdtemp(prefix="activity-") + "/a"
    clicks = spark.createDataFrame([(1, dt.datetime(2024, 1, 31, 12)), (1, dt.datetime(2024, 2, 1)), (2, dt.datetime(2024, 1, 1)),
                                    (None, dt.datetime(2024, 1, 1)), (3, None)], "user_id long, click_time timestamp")
    A.add_load(clicks, root, dt.date(2024, 2, 1), first=True)
    for _ in range(2):
        A.add_load(spark.createDataFrame([(2, dt.datetime(2024, 2, 29))], clicks.schema), root, dt.date(2024, 3, 1))
    assert [n for n in os.listdir(f"{root}/load=2024-03-01") if n.startswith("month")] == ["month=2024-02-01"]
    table = A.read_activity(spark, root, dt.date(2024, 3, 1))
    spans = {r[0]: r[1:] for r in A.member_spans(table).collect()}
    assert spans == {1: (dt.date(2024, 1, 31), dt.date(2024, 2, 1)), 2: (dt.date(2024, 1, 1), dt.date(2024, 2, 29))}
    assert sorted(map(tuple, A.days_since(A.activity_until(table, dt.date(2024, 2, 28)), dt.date(2024, 1, 31)).collect())) == [
        (1, dt.date(2024, 1, 31)), (1, dt.date(2024, 2, 1))]
