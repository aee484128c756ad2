"""Member activity metrics over a click stream: active days, streaks, silent and lost
members, daily active users, top pages and member samples.

Every job first reduces clicks to distinct ``(member, day)`` pairs or to per-member
aggregates. Those reductions run as partial (map-side) aggregations, so a member holding
a large share of all clicks is collapsed before any shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tidepool.functions.columns import minutes_between, utc_day_start


def member_clicks(clicks: DataFrame, key: str = "user_id", ts: str = "click_time") -> DataFrame:
    """Clicks of known members at known times (anonymous or timeless rows dropped)."""
    return clicks.where(F.col(key).isNotNull() & F.col(ts).isNotNull())


def _until(clicks: DataFrame, ts: str, as_of: _dt.date) -> DataFrame:
    return clicks.where(F.col(ts) < utc_day_start(as_of + _dt.timedelta(days=1)))


def _within(clicks: DataFrame, ts: str, first: _dt.date, last: _dt.date) -> DataFrame:
    return clicks.where((F.col(ts) >= utc_day_start(first))
                        & (F.col(ts) < utc_day_start(last + _dt.timedelta(days=1))))


def consecutive_runs(df: DataFrame, key: str, day: str, min_len: int = 3,
                     start_name: str = "run_start", length_name: str = "run_length") -> DataFrame:
    """Maximal runs of consecutive dates, or of consecutive whole numbers such as years, per key.

    Runs have at least ``min_len`` values. Values are first made distinct per key (a repeated
    one would break the numbering). Within a run, ``value - row_number`` is constant, so a run
    is one group of that value. Each window partition holds one key's distinct values, which
    the calendar span bounds.
    """
    days = df.select(key, day).where(F.col(key).isNotNull() & F.col(day).isNotNull()).distinct()
    w = Window.partitionBy(key).orderBy(day)
    number = F.row_number().over(w)
    is_date = isinstance(df.schema[day].dataType, DateType)
    grouped = days.withColumn("_grp", F.date_sub(F.col(day), number) if is_date else F.col(day) - number)
    runs = (grouped.groupBy(key, "_grp")
            .agg(F.min(day).alias(start_name), F.count("*").cast("int").alias(length_name)))
    return runs.where(F.col(length_name) >= min_len).select(key, start_name, length_name)


def member_active_days(clicks: DataFrame, key: str = "user_id", ts: str = "click_time") -> DataFrame:
    """One row per member and UTC day: clicks, first and last click of that day."""
    return (member_clicks(clicks, key, ts)
            .groupBy(key, F.to_date(ts).alias("dt"))
            .agg(F.count("*").alias("clicks"),
                 F.min(ts).alias("first_click"),
                 F.max(ts).alias("last_click"))
            .select(key, "dt", "clicks", "first_click", "last_click"))


def active_streaks(clicks: DataFrame, as_of: _dt.date, window_days: int = 7, min_days: int = 3,
                   key: str = "user_id", ts: str = "click_time") -> DataFrame:
    """Runs of at least ``min_days`` consecutive active days inside the window ending ``as_of``.

    The window is ``as_of - window_days + 1 .. as_of``; runs are clipped at its start. The
    time range is a plain timestamp filter, so it reaches the Parquet scan.
    """
    first = as_of - _dt.timedelta(days=window_days - 1)
    days = (_within(member_clicks(clicks, key, ts), ts, first, as_of)
            .select(key, F.to_date(ts).alias("_day")))
    runs = consecutive_runs(days, key, "_day", min_days, "run_start", "streak_days")
    return runs.withColumn("dt", F.lit(as_of))


def active_streak_count(streaks: DataFrame, as_of: _dt.date, key: str = "user_id") -> DataFrame:
    """Exactly one row: ``(dt, member_count)``, distinct members with a streak."""
    return streaks.agg(F.count_distinct(key).alias("member_count")).select(
        F.lit(as_of).alias("dt"), "member_count")


def _span_per_member(clicks: DataFrame, as_of: _dt.date, key: str, ts: str) -> DataFrame:
    return (_until(member_clicks(clicks, key, ts), ts, as_of)
            .groupBy(key)
            .agg(F.min(F.to_date(ts)).alias("first_day"), F.max(F.to_date(ts)).alias("last_day")))


def silent_members(clicks: DataFrame, as_of: _dt.date, days: int = 7, cohort_only: bool = False,
                   key: str = "user_id", ts: str = "click_time") -> DataFrame:
    """Exactly one row: members active only on their first day, that day ``days`` or more ago.

    With ``cohort_only`` the first day must be exactly ``as_of - days``.
    """
    return count_silent(_span_per_member(clicks, as_of, key, ts), as_of, days, cohort_only)


def count_silent(per: DataFrame, as_of: _dt.date, days: int = 7, cohort_only: bool = False) -> DataFrame:
    """``silent_members`` from the first and last active day of every member."""
    limit = F.lit(as_of - _dt.timedelta(days=days))
    old = (F.col("first_day") == limit) if cohort_only else (F.col("first_day") <= limit)
    silent = (F.col("first_day") == F.col("last_day")) & old
    return per.agg(F.count(F.when(silent, 1)).alias("silent_count")).select(
        F.lit(as_of).alias("dt"), "silent_count")


def lost_members(clicks: DataFrame, as_of: _dt.date, days: int = 30,
                 key: str = "user_id", ts: str = "click_time") -> DataFrame:
    """Exactly one row: members whose last active day is before ``as_of - days``."""
    return count_lost(_span_per_member(clicks, as_of, key, ts), as_of, days)


def count_lost(per: DataFrame, as_of: _dt.date, days: int = 30) -> DataFrame:
    """``lost_members`` from the last active day of every member."""
    limit = F.lit(as_of - _dt.timedelta(days=days))
    return per.agg(F.count(F.when(F.col("last_day") < limit, 1)).alias("lost_count")).select(
        F.lit(as_of).alias("dt"), "lost_count")


def member_first_day(clicks: DataFrame, key: str = "user_id", ts: str = "click_time") -> DataFrame:
    """Per member: first active UTC day (the install day) and number of active days."""
    d = F.to_date(ts)
    return (member_clicks(clicks, key, ts)
            .groupBy(key)
            .agg(F.min(d).alias("first_day"), F.count_distinct(d).alias("active_days")))


def daily_active_users(clicks: DataFrame, key: str = "user_id", ts: str = "click_time") -> DataFrame:
    """Distinct members per UTC click day."""
    return (member_clicks(clicks, key, ts)
            .groupBy(F.to_date(ts).alias("dt"))
            .agg(F.count_distinct(key).alias("active_users")))


def daily_active_users_approx(clicks: DataFrame, rsd: float = 0.01, key: str = "user_id",
                              ts: str = "click_time") -> DataFrame:
    """Estimated distinct members per UTC click day (HyperLogLog++, relative SD ``rsd``).

    Each day's sketch is a fixed few kilobytes, so memory does not grow with the clicks.
    """
    return (member_clicks(clicks, key, ts)
            .groupBy(F.to_date(ts).alias("dt"))
            .agg(F.approx_count_distinct(key, rsd).cast("double").alias("active_users_est")))


def top_pages_per_day(clicks: DataFrame, k: int = 3, page: str = "browse_id",
                      ts: str = "click_time") -> DataFrame:
    """The ``k`` most clicked pages of each UTC day, ties by page in binary order.

    Counting is a partial aggregation; the ``row_number <= k`` filter is planned as a
    group limit, which also trims each day's candidates before the window's shuffle.
    """
    counts = (clicks.where(F.col(ts).isNotNull())
              .groupBy(F.to_date(ts).alias("dt"), F.col(page))
              .agg(F.count("*").alias("clicks")))
    w = Window.partitionBy("dt").orderBy(F.desc("clicks"), F.asc(page))
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("dt", "rank", page, "clicks"))


def sample_rows(df: DataFrame, n: int, seed: int = 0, key: str = "user_id") -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, chosen by a seeded hash of the key.

    The same seed and input give the same rows; any row can be drawn under some seed. The
    ordered limit runs as a distributed top-n, so only ``n`` rows per task move.
    """
    order: list[Column] = [F.xxhash64(F.lit(seed), F.col(key)), F.col(key)]
    return df.dropDuplicates([key]).orderBy(*order).limit(n)


def browse_span(clicks: DataFrame, key: str = "user_id", ts: str = "click_time") -> DataFrame:
    """Per member: minutes from first to last click, and the number of clicks (steps)."""
    return (member_clicks(clicks, key, ts)
            .groupBy(key)
            .agg(minutes_between(F.max(ts), F.min(ts)).alias("span_minutes"),
                 F.count("*").alias("steps")))


def member_retention(clicks: DataFrame, offsets: tuple[int, ...] = (1, 7, 30), key: str = "user_id",
                     ts: str = "click_time") -> DataFrame:
    """Per install-day cohort: members, and members active again ``n`` days later.

    A member's install day is its first active UTC day. ``retained_<n>`` counts cohort
    members with activity exactly ``n`` days after it. Built from distinct (member, day)
    pairs and each member's first day, both partial aggregations.
    """
    days = member_clicks(clicks, key, ts).select(key, F.to_date(ts).alias("_d")).distinct()
    first = days.groupBy(key).agg(F.min("_d").alias("first_day"))
    since = days.join(first, key).withColumn("_n", F.datediff("_d", "first_day"))
    aggs = [F.count_distinct(key).alias("members")]
    aggs += [F.count_distinct(F.when(F.col("_n") == n, F.col(key))).alias(f"retained_{n}") for n in offsets]
    return since.groupBy("first_day").agg(*aggs)


def member_daily_report(clicks: DataFrame, key: str = "user_id", ts: str = "click_time") -> DataFrame:
    """Active, new, streak, silent and lost members of every day on which anyone is active.

    The last three hold for a member over ranges of days that follow from their active days:
    a third day in a row counts for five days, a lone first day from a week later until the
    next active day, any last day from 31 days later until the next. Each range adds one on
    its first day and takes one off after its last, so the reports are running sums over a
    table of one row per date, and no member is paired with all days.
    """
    days = member_clicks(clicks, key, ts).select(F.col(key).alias("member"), F.to_date(ts).alias("day")).distinct()
    by_day = Window.partitionBy("member").orderBy("day")
    days = days.select("member", "day", F.lag("day").over(by_day).alias("previous"), F.lead("day").over(by_day).alias("next"),
                       (F.lag("day", 2).over(by_day) == F.date_sub("day", 2)).alias("third"))
    next_third = F.min(F.when(F.col("third"), F.col("day"))).over(by_day.rowsBetween(1, Window.unboundedFollowing))
    days = days.withColumn("next_third", next_third)
    never = F.lit(_dt.date(9999, 12, 31))
    until = F.coalesce("next", never)
    ranges = {"streak_members": (F.col("third"), F.col("day"), F.least(F.date_add("day", 5), F.coalesce("next_third", never))),
              "silent_members": (F.col("previous").isNull(), F.date_add("day", 7), until),
              "lost_members": (F.lit(True), F.date_add("day", 31), until)}

    def change(name: str, day: Column, by: int, when: Column) -> Column:
        return F.when(when, F.struct(day.alias("dt"), F.lit(name).alias("name"), F.lit(by).alias("by")))

    changes = [change("active_members", F.col("day"), 1, F.lit(True)),
               change("new_members", F.col("day"), 1, F.col("previous").isNull())]
    for name, (holds, start, end) in ranges.items():
        changes += [change(name, start, 1, holds & (start < end)), change(name, end, -1, holds & (start < end))]
    per_date = (days.select(F.explode(F.array_compact(F.array(*changes))).alias("c")).groupBy("c.dt")
                .agg(*[F.sum(F.when(F.col("c.name") == n, F.col("c.by")).otherwise(0)).alias(n)
                       for n in ("active_members", "new_members", *ranges)]))
    so_far = Window.orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)
    return per_date.select("dt", "active_members", "new_members", *[F.sum(n).over(so_far).alias(n) for n in ranges]) \
                   .where("active_members > 0")


def action_funnel(events: DataFrame, steps: tuple[str, ...]) -> DataFrame:
    """``(step_no, action, members)``: how many members reach each of the ``steps`` in turn.

    A step is reached with the first event of its action at or after the time at which the
    step before was reached.
    """
    reached = events.where(F.col("action") == steps[0]).groupBy("user_id").agg(F.min("act_time").alias("at_1"))
    for n, step in enumerate(steps[1:], 2):
        later = events.where(F.col("action") == step).select(F.col("user_id").alias("_user"), "act_time")
        done = [f"at_{k}" for k in range(1, n)]
        reached = reached.join(later, (F.col("user_id") == F.col("_user")) & (F.col("act_time") >= F.col(done[-1])), "left") \
                         .groupBy("user_id", *done).agg(F.min("act_time").alias(f"at_{n}"))
    counts = reached.agg(*[F.count(f"at_{n}").alias(f"n_{n}") for n in range(1, len(steps) + 1)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("step_no"), F.lit(step).alias("action"), F.col(f"n_{n}").alias("members"))
        for n, step in enumerate(steps, 1)])))
