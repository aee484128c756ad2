"""Member activity jobs over ``browse_log`` and ``member_profiles``."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import members as M
from tidepool.plans._common import output_dir, table, write_day_partition
from tidepool.sources.sinks import materialize, read_partitioned, replace_partitions

AS_OF = _dt.date(2024, 4, 30)


def active_streaks_daily(spark: SparkSession, base_dir: str, as_of: _dt.date = AS_OF,
                         table_path: str | None = None) -> DataFrame:
    """Members active on 3+ consecutive days of the 7 ending ``as_of``, written to partition ``dt=as_of``.

    Rerunning a date replaces its partition.
    """
    clicks = table(spark, base_dir, "browse_log")
    streaks = M.active_streaks(clicks, as_of, 7, 3)
    path = table_path or output_dir(spark, "active_streaks")
    return write_day_partition(spark, streaks, path, "dt", as_of)


def active_streak_count(spark: SparkSession, base_dir: str, as_of: _dt.date = AS_OF,
                        table_path: str | None = None) -> DataFrame:
    """One row: distinct members with a 3-day streak in the week ending ``as_of``."""
    clicks = table(spark, base_dir, "browse_log")
    count = M.active_streak_count(M.active_streaks(clicks, as_of, 7, 3), as_of)
    path = table_path or output_dir(spark, "active_streak_count")
    return write_day_partition(spark, count, path, "dt", as_of)


def silent_members(spark: SparkSession, base_dir: str, as_of: _dt.date = AS_OF,
                   table_path: str | None = None) -> DataFrame:
    """One row: members active only on their install day, that day a week or more ago."""
    clicks = table(spark, base_dir, "browse_log")
    report = M.silent_members(clicks, as_of, 7, False)
    path = table_path or output_dir(spark, "silent_members")
    return write_day_partition(spark, report, path, "dt", as_of)


def lost_members(spark: SparkSession, base_dir: str, as_of: _dt.date = AS_OF,
                 table_path: str | None = None) -> DataFrame:
    """One row: members last active more than 30 days before ``as_of``."""
    clicks = table(spark, base_dir, "browse_log")
    report = M.lost_members(clicks, as_of, 30)
    path = table_path or output_dir(spark, "lost_members")
    return write_day_partition(spark, report, path, "dt", as_of)


def member_first_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each member's install day (first active UTC day) and number of active days."""
    return M.member_first_day(table(spark, base_dir, "browse_log"))


def member_active_days(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Member-day activity table, partitioned by day; recomputed days are replaced."""
    days = materialize(M.member_active_days(table(spark, base_dir, "browse_log")), "member-days")
    path = table_path or output_dir(spark, "member_active_days")
    replace_partitions(days, path, "dt")
    return read_partitioned(spark, path, days.schema).select(*days.columns)


def daily_active_users(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Distinct members per UTC click day, stored one partition per day."""
    dau = materialize(M.daily_active_users(table(spark, base_dir, "browse_log")), "daily-users")
    path = table_path or output_dir(spark, "daily_active_users")
    replace_partitions(dau, path, "dt")
    return read_partitioned(spark, path, dau.schema).select(*dau.columns)


def daily_active_users_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct members per UTC click day, within about 1% (one standard error)."""
    return M.daily_active_users_approx(table(spark, base_dir, "browse_log"), rsd=0.01)


def top_pages_per_day(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The three most clicked pages of each UTC day."""
    return M.top_pages_per_day(table(spark, base_dir, "browse_log"), k)


def sample_members(spark: SparkSession, base_dir: str, n: int = 100, seed: int = 0) -> DataFrame:
    """Exactly ``n`` distinct member profiles drawn by a seeded hash, for manual review."""
    return M.sample_rows(table(spark, base_dir, "member_profiles"), n, seed, "user_id")


def browse_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per member: minutes from first to last click and the number of clicks."""
    return M.browse_span(table(spark, base_dir, "browse_log"))


def browse_log_import(spark: SparkSession, base_dir: str, day: _dt.date = AS_OF,
                      table_path: str | None = None) -> DataFrame:
    """Load one load-day of raw clicks into partition ``dt=day``, replacing it on rerun."""
    raw = table(spark, base_dir, "browse_log")
    rows = raw.where(F.col("dt") == F.lit(day))
    path = table_path or output_dir(spark, "browse_log_import")
    return write_day_partition(spark, rows, path, "dt", day).select(*raw.columns)


def member_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Install-day cohorts with the members active again 1, 7 and 30 days later."""
    return M.member_retention(table(spark, base_dir, "browse_log"), (1, 7, 30))


def member_daily_report(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """The daily member reports of every day with clicks, one partition per day, replaced on rerun."""
    report = materialize(M.member_daily_report(table(spark, base_dir, "browse_log")), "member-report")
    path = table_path or output_dir(spark, "member_daily_report")
    replace_partitions(report, path, "dt")
    return read_partitioned(spark, path, report.schema).select(*report.columns)
