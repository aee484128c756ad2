"""Type-2 slowly changing dimension ("zipper table") with merge, replay and rollback.

A version is valid on ``[start_date, end_date)``; the open version of a key ends on
9999-12-31. Daily changes are full attribute rows of the keys created or modified the
day before; the change's version date is the date part of its modify time (its create
time when the modify time is missing).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN_END = _dt.date(9999, 12, 31)
SHOP_ATTRS = ["shopid", "userid", "areaid", "shopname", "shoplevel", "status", "createtime", "modifytime"]
TIES = ["createtime", "shopname", "areaid", "shoplevel", "status", "userid"]
OLDER = "older than the open version"
DIM_COLS = SHOP_ATTRS + ["start_date", "end_date"]


def version_date(created: Column, modified: Column) -> Column:
    """Date part (first ten characters) of the modify time, else of the create time."""
    text = F.substring(F.coalesce(modified, created), 1, 10)
    return F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))


def latest_per_key(rows: DataFrame, key: str = "shopid", load: str | None = None) -> DataFrame:
    """One row per key (and ``load`` value, if given), with its ``start_date``.

    The row with the greatest version date stays, then the greatest modify time (missing
    lowest), then the greatest of ``TIES`` in their order; exact repeats collapse. It is a
    single ``max`` over a struct, a partial aggregation, so a key with many rows is reduced
    before the shuffle.
    """
    order = [version_date(F.col("createtime"), F.col("modifytime")).alias("start_date"), F.col("modifytime"),
             *[F.col(c) for c in TIES]]
    keys = [key, *([load] if load else [])]
    best = rows.groupBy(*keys).agg(F.max(F.struct(*order)).alias("_v"))
    return best.select(*keys, "_v.*").select(*SHOP_ATTRS, "start_date", *keys[1:])


def scd2_init(snapshot: DataFrame, key: str = "shopid") -> DataFrame:
    """First load: one open version per key from a full extract."""
    return latest_per_key(snapshot, key).withColumn("end_date", F.lit(OPEN_END))


def scd2_apply(dim: DataFrame, changes: DataFrame, key: str = "shopid",
               load: str = "dt") -> tuple[DataFrame, DataFrame]:
    """Apply changes from any number of loads, in ``load`` order, to a dimension.

    ``changes`` holds at most one row per key and load, with ``start_date``. Applied one
    load at a time the rules are: a change older than its key's open version is
    rejected; one with the same start replaces the open version; a later one closes the
    open version at its start; new keys get an open version. Because accepted starts
    never decrease, this equals a single pass: a change is accepted exactly when its
    start is at least every earlier start of its key (the open version included), a
    later accepted change with an equal start replaces the earlier one, and each version
    ends where the key's next version starts. Closed versions are untouched.

    Returns ``(new_dimension, rejected_changes)``; a rejected change carries the start of the
    version then open as ``open_start``. Windows are per key, over that key's
    changes only.
    """
    open_end = F.lit(OPEN_END)
    closed = dim.where(F.col("end_date") != open_end).select(*DIM_COLS)
    current = (dim.where(F.col("end_date") == open_end)
               .select(*SHOP_ATTRS, "start_date", F.lit(None).cast("string").alias("_load")))
    incoming = changes.select(*SHOP_ATTRS, "start_date", F.col(load).cast("string").alias("_load"))
    cand = current.unionByName(incoming)
    by_load = Window.partitionBy(key).orderBy(F.col("_load").asc_nulls_first())
    earlier = F.max("start_date").over(by_load.rowsBetween(Window.unboundedPreceding, -1))
    cand = cand.withColumn("open_start", earlier) \
               .withColumn("_ok", F.col("open_start").isNull() | (F.col("start_date") >= F.col("open_start")))
    rejected = cand.where(~F.col("_ok")).select(
        *SHOP_ATTRS, "start_date", F.col("_load").alias(load), "open_start",
        F.lit(OLDER).alias("reason"))
    by_start = Window.partitionBy(key).orderBy(F.col("start_date"), F.col("_load").desc_nulls_last())
    ok = cand.where(F.col("_ok"))
    kept = (ok.withColumn("_prev_start", F.lag("start_date").over(by_start))
            .where(F.col("_prev_start").isNull() | (F.col("_prev_start") != F.col("start_date"))))
    nxt = F.lead("start_date").over(Window.partitionBy(key).orderBy("start_date"))
    versions = kept.select(*SHOP_ATTRS, "start_date", F.coalesce(nxt, open_end).alias("end_date"))
    return closed.unionByName(versions), rejected


def merge_day(current: DataFrame, changes: DataFrame, key: str = "shopid") -> DataFrame:
    """One day's changes met with the open versions: one join, and one row per outcome.

    ``kind`` tells the versions now open, those that the day closed, and the ``rejected`` changes,
    which carry the start of the version that they are older than. Both inputs hold one row per key.
    """
    version = F.struct(*SHOP_ATTRS, "start_date")
    both = current.select(key, version.alias("old")).join(changes.select(key, version.alias("new")), key, "full")
    old, new = F.col("old").isNotNull(), F.col("new").isNotNull()
    stale = old & new & ~F.coalesce(F.col("new.start_date") >= F.col("old.start_date"), F.lit(False))

    def row(when: Column, kind: str, source: str, end: Column, open_start: Column) -> Column:
        return F.when(when, F.struct(F.lit(kind).alias("kind"), F.col(source).alias("v"), end.alias("end_date"),
                                     open_start.alias("open_start")))

    none, open_end = F.lit(None).cast("date"), F.lit(OPEN_END)
    outcomes = F.array_compact(F.array(
        row(new & ~stale, "open", "new", open_end, none),
        row(old & (~new | stale), "open", "old", open_end, none),
        row(old & new & (F.col("new.start_date") > F.col("old.start_date")), "closed", "old", F.col("new.start_date"), none),
        row(stale, "rejected", "new", none, F.col("old.start_date"))))
    return both.select(F.inline(outcomes)).select(
        "v.*", "end_date", "open_start", F.when(F.col("kind") == "rejected", F.lit(OLDER)).alias("reason"), "kind")


def scd2_merge(dim: DataFrame, changes: DataFrame, key: str = "shopid") -> tuple[DataFrame, DataFrame]:
    """Apply one day's changes (one row per key, with ``start_date``) by the rules of ``scd2_apply``."""
    is_open = F.col("end_date") == F.lit(OPEN_END)
    merged = merge_day(dim.where(is_open), changes, key)
    return (dim.where(~is_open).select(*DIM_COLS).unionByName(merged.where("kind != 'rejected'").select(*DIM_COLS)),
            merged.where("kind = 'rejected'").select(*SHOP_ATTRS, "start_date", "open_start", "reason"))


def scd2_rollback(dim: DataFrame, to_date: _dt.date) -> DataFrame:
    """The dimension as it stood at the end of ``to_date``.

    Versions starting later are dropped; the version valid on ``to_date`` is reopened;
    versions closed by then stay as they are. One scan, no join.
    """
    d = F.lit(to_date)
    kept = dim.where(F.col("start_date") <= d)
    return kept.withColumn("end_date", F.when(F.col("end_date") > d, F.lit(OPEN_END))
                           .otherwise(F.col("end_date")))


def scd2_as_of(dim: DataFrame, on_date: _dt.date) -> DataFrame:
    """The version of each key valid on ``on_date``."""
    d = F.lit(on_date)
    return dim.where((F.col("start_date") <= d) & (d < F.col("end_date")))
