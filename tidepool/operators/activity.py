"""Member activity kept as bitmaps, so that daily reports needn't read old clicks again.

The table has one row per member and month: ``user_id``, ``month`` (its first day) and ``days``, in which bit
``n - 1`` is set if the member clicked on day ``n``. Months are stored by load day, each load with all
members of the months that it touches, and the latest load of a month counts.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.members import member_clicks
from tidepool.sources.sinks import hadoop_path_exists, materialize

ACTIVITY = "user_id long, days int, load date, month date"


def active_days(clicks: DataFrame, key: str = "user_id", ts: str = "click_time") -> DataFrame:
    """The activity table of some clicks. Anonymous and timeless ones don't count."""
    day = F.to_date(ts)
    bit = F.call_function("shiftleft", F.lit(1), F.dayofmonth(day) - 1)
    return (member_clicks(clicks, key, ts).groupBy(F.col(key).alias("user_id"), F.trunc(day, "month").alias("month"))
            .agg(F.bit_or(bit).alias("days")))


def read_activity(spark: SparkSession, root: str, through: _dt.date, before: bool = False) -> DataFrame:
    """The activity table as the loads up to ``through`` left it, or those before that day."""
    stored = spark.read.schema(ACTIVITY).option("basePath", root).parquet(root)
    stored = stored.where(F.col("load") < F.lit(through) if before else F.col("load") <= F.lit(through))
    latest = {r["month"]: r["load"] for r in stored.groupBy("month").agg(F.max("load").alias("load")).collect()}
    current = F.lit(False)
    for month, load in latest.items():
        current = current | ((F.col("month") == F.lit(month)) & (F.col("load") == F.lit(load)))
    return stored.where(current).select("user_id", "month", "days")


def has_loads_before(spark: SparkSession, root: str, day: _dt.date) -> bool:
    return hadoop_path_exists(spark, root) and bool(
        spark.read.schema(ACTIVITY).option("basePath", root).parquet(root).where(F.col("load") < F.lit(day)).take(1))


def add_load(clicks: DataFrame, root: str, day: _dt.date, first: bool = False) -> None:
    """Add the clicks that were loaded on ``day``, or ``first`` all that were loaded up to it.

    Only the months in which they fall are written; a rerun replaces them.
    """
    fresh = materialize(active_days(clicks), "active-days")
    rows = fresh
    if not first:
        months = [r[0] for r in fresh.select("month").distinct().collect()]
        rows = fresh.unionByName(read_activity(clicks.sparkSession, root, day, before=True).where(F.col("month").isin(months)))
    (rows.groupBy("user_id", "month").agg(F.bit_or("days").alias("days")).hint("rebalance", "month")
     .write.mode("overwrite").partitionBy("month").parquet(f"{root}/load={day}"))


def _bit(number: Column) -> Column:
    """The number of the highest bit, from 0."""
    return F.length(F.bin(number)) - 1


def activity_until(activity: DataFrame, as_of: _dt.date) -> DataFrame:
    """The table without the days after ``as_of``."""
    month = as_of.replace(day=1)
    days = F.when(F.col("month") < F.lit(month), F.col("days")).otherwise(F.col("days").bitwiseAND((1 << as_of.day) - 1))
    return activity.where(F.col("month") <= F.lit(month)).withColumn("days", days).where("days != 0")


def member_spans(activity: DataFrame) -> DataFrame:
    """``(user_id, first_day, last_day)`` of every member."""
    lowest = F.col("days").bitwiseAND(-F.col("days"))
    return activity.groupBy("user_id").agg(F.min(F.date_add("month", _bit(lowest))).alias("first_day"),
                                           F.max(F.date_add("month", _bit(F.col("days")))).alias("last_day"))


def days_since(activity: DataFrame, first: _dt.date) -> DataFrame:
    """``(user_id, day)`` for every active day from ``first`` on."""
    recent = activity.where(F.col("month") >= F.lit(first.replace(day=1)))
    number = F.explode(F.filter(F.sequence(F.lit(0), F.lit(30)), lambda n: F.call_function("getbit", F.col("days"), n) == 1))
    return recent.select("user_id", "month", number.alias("n")).select("user_id", F.date_add("month", F.col("n")).alias("day")) \
                 .where(F.col("day") >= F.lit(first))
