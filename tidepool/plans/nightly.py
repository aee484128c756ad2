"""The nightly warehouse run: load a day, then make that night's key figures.

The warehouse is a folder with the tables ``browse_log``, ``trade_orders`` and ``shop_snapshots``, partitioned by
load day, so every job of this package also runs on it. Beside them it keeps the members' activity, the
replayed shop dimension and the history of nightly figures. A night reads its own clicks and shop changes
only; older ones count through the activity table and the stored dimension.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import activity as A
from tidepool.operators import members as M
from tidepool.operators import orders as O
from tidepool.plans import scd
from tidepool.plans._common import output_dir, table, write_day_partition
from tidepool.sources.sinks import hadoop_path_exists, overwrite_partition

LOADED = ("browse_log", "trade_orders", "shop_snapshots")


def _load(spark: SparkSession, base_dir: str, warehouse: str, day: _dt.date) -> None:
    """Load the day's rows of all tables; a new warehouse first gets all earlier loads."""
    for name in LOADED:
        rows, target = table(spark, base_dir, name), f"{warehouse}/{name}.parquet"
        if not hadoop_path_exists(spark, f"{target}/_SUCCESS"):
            (rows.where(F.col("dt") < F.lit(str(day))).hint("rebalance", "dt").write.mode("overwrite").partitionBy("dt").parquet(target))
        overwrite_partition(rows.where(F.col("dt") == F.lit(str(day))), target, "dt", day)


def nightly_run(spark: SparkSession, base_dir: str, day: _dt.date = _dt.date(2024, 4, 30), warehouse: str | None = None) -> DataFrame:
    """Load ``day`` into the warehouse and return its row of key figures, which also joins the history of nights.

    Loads after ``day`` count for nothing. A rerun replaces the day's loads and its row.
    """
    warehouse = warehouse or output_dir(spark, "warehouse")
    _load(spark, base_dir, warehouse, day)
    schemas = {name: table(spark, base_dir, name).schema for name in LOADED}
    clicks, orders, _ = (spark.read.schema(schemas[n]).parquet(f"{warehouse}/{n}.parquet").where(F.col("dt") <= F.lit(str(day)))
                         for n in LOADED)
    tonight = F.col("dt") == F.lit(str(day))

    active = f"{warehouse}/member_activity"
    if not A.has_loads_before(spark, active, day):
        A.add_load(clicks.where(~tonight), active, day - _dt.timedelta(days=1), first=True)
    A.add_load(clicks.where(tonight), active, day)
    activity = A.activity_until(A.read_activity(spark, active, day), day)
    spans = A.member_spans(activity)
    week = M.consecutive_runs(A.days_since(activity, day - _dt.timedelta(days=6)), "user_id", "day", 3)

    figures = [
        clicks.where(tonight).agg(F.count("*").alias("clicks_loaded")),
        orders.where(tonight).agg(F.count("*").alias("orders_loaded")),
        A.days_since(activity, day).agg(F.count("*").alias("active_users")),
        M.active_streak_count(week, day).select(F.col("member_count").alias("streak_members")),
        M.count_silent(spans, day).select(F.col("silent_count").alias("silent_members")),
        M.count_lost(spans, day).select(F.col("lost_count").alias("lost_members")),
        O.dedupe_orders(orders, day.year).agg(F.count("*").alias("order_cnt"), F.coalesce(F.sum("paymoney"), F.lit(0))
                                              .cast("decimal(28,2)").alias("order_amount")),
        scd.replay_further(spark, warehouse, f"{warehouse}/shop_dim", str(day)).agg(F.count_distinct("shopid").alias("shops")),
    ]
    found = {name: value for figure in figures for name, value in figure.first().asDict().items()}
    row = spark.createDataFrame([(day, *found.values())], "dt date, clicks_loaded long, orders_loaded long, active_users long, "
                                "streak_members long, silent_members long, lost_members long, order_cnt long, "
                                "order_amount decimal(28,2), shops long")
    return write_day_partition(spark, row, f"{warehouse}/nightly_figures", "dt", day)
