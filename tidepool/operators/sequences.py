"""Sequence analytics: sessions, turning points, stay merging, date segments and global
numbering.

Ordered computations are split so that no single task has to hold one key's whole
history:

* sessions order each key's clicks inside fixed time buckets, then stitch the buckets
  together with a small per-bucket summary, so a member holding a large share of all
  clicks is spread over as many tasks as it has buckets;
* global numbering range-partitions the rows (a random tie-breaker splits runs of equal
  keys), fixes that partitioning once with a checkpoint, and adds to each row its
  position within its partition plus the sizes of all earlier partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import work_root

_MICROS_PER_MINUTE = 60_000_000


def _time_bucket(ts: str, bucket_micros: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(float(bucket_micros))).cast("long")


def _is_split(gap_micros: Column, threshold: int, split_on_equal: bool) -> Column:
    return gap_micros >= threshold if split_on_equal else gap_micros > threshold


def sessionize(clicks: DataFrame, key: str = "user_id", ts: str = "click_time",
               gap_minutes: float = 30, split_on_equal: bool = True, bucket_minutes: float = 60,
               session_col: str = "session_no") -> DataFrame:
    """Every click with its key's session number, counted from 1.

    A click opens a new session when its gap to the previous click of the same key is at
    least ``gap_minutes`` (strictly more with ``split_on_equal=False``). Gaps are exact in
    microseconds; clicks at equal times share a session. The result does not depend on
    ``bucket_minutes``, which only sets how finely one key's clicks are spread.
    """
    gap = int(round(gap_minutes * _MICROS_PER_MINUTE))
    bucket = int(round(bucket_minutes * _MICROS_PER_MINUTE))
    rows = (clicks.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
            .withColumn("_b", _time_bucket(ts, bucket)))
    w = Window.partitionBy(key, "_b").orderBy(ts)
    prev = F.lag(ts).over(w)
    gap_in = F.unix_micros(F.col(ts)) - F.unix_micros(prev)
    rows = rows.withColumn("_inner", F.when(prev.isNotNull() & _is_split(gap_in, gap, split_on_equal), 1)
                           .otherwise(0))
    rows = rows.withColumn("_run", F.sum("_inner").over(
        w.rangeBetween(Window.unboundedPreceding, Window.currentRow)))

    stats = rows.groupBy(key, "_b").agg(F.min(ts).alias("_bmin"), F.max(ts).alias("_bmax"),
                                        F.sum("_inner").alias("_binner"))
    wb = Window.partitionBy(key).orderBy("_b")
    prev_max = F.lag("_bmax").over(wb)
    gap_first = F.unix_micros(F.col("_bmin")) - F.unix_micros(prev_max)
    stats = stats.withColumn("_first", F.when(prev_max.isNull(), 1)
                             .when(_is_split(gap_first, gap, split_on_equal), 1).otherwise(0))
    stats = stats.withColumn("_offset", F.coalesce(F.sum(F.col("_first") + F.col("_binner")).over(
        wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))

    out = rows.join(stats.select(key, "_b", "_first", "_offset"), [key, "_b"])
    number = (F.col("_offset") + F.col("_first") + F.col("_run")).cast("int")
    return out.select(*clicks.columns, number.alias(session_col))


def previous_time(df: DataFrame, key: str, ts: str, bucket_minutes: float = 60,
                  name: str = "prev_ts") -> DataFrame:
    """Add the previous ``ts`` of the same key (null for the key's first row).

    Same bucketed layout as ``sessionize``: rows are ordered within ``(key, time bucket)``
    and a bucket's first row takes the latest time of the key's previous bucket.
    """
    bucket = int(round(bucket_minutes * _MICROS_PER_MINUTE))
    rows = df.withColumn("_b", _time_bucket(ts, bucket))
    w = Window.partitionBy(key, "_b").orderBy(ts)
    rows = rows.withColumn("_prev_in", F.lag(ts).over(w))
    stats = rows.groupBy(key, "_b").agg(F.max(ts).alias("_bmax"))
    stats = stats.withColumn("_prev_b", F.lag("_bmax").over(Window.partitionBy(key).orderBy("_b")))
    out = rows.join(stats.select(key, "_b", "_prev_b"), [key, "_b"])
    return out.select(*df.columns, F.coalesce("_prev_in", "_prev_b").alias(name))


def session_stats(clicks: DataFrame, key: str = "user_id", ts: str = "click_time",
                  gap_minutes: float = 30, split_on_equal: bool = True,
                  bucket_minutes: float = 60) -> DataFrame:
    """Per key and session: start, duration in minutes (last minus first click), steps."""
    s = sessionize(clicks.select(key, ts), key, ts, gap_minutes, split_on_equal, bucket_minutes)
    return (s.groupBy(key, "session_no")
            .agg(F.min(ts).alias("session_start"),
                 ((F.unix_micros(F.max(ts)) - F.unix_micros(F.min(ts))) / F.lit(60_000_000.0))
                 .alias("duration_minutes"),
                 F.count("*").alias("steps")))


def hours_minutes(text: Column) -> Column:
    """Minutes after midnight of an ``H:mm`` time text (null if it does not parse)."""
    parts = F.split(text, ":")
    return F.get(parts, 0).try_cast("int") * 60 + F.get(parts, 1).try_cast("int")


def peaks_troughs(ticks: DataFrame, keys: tuple[str, ...] = ("id", "trade_date"), time: str = "time",
                  value: str = "price") -> DataFrame:
    """Ticks strictly above both neighbours (``max``) or strictly below both (``min``).

    Neighbours follow the time of day, ties by value. Exact repeated ticks count once;
    the first and last tick of a group and plateaus are never reported. Each window
    partition is one security-day, whose size the trading hours bound.
    """
    t = ticks.where(F.col(value).isNotNull()).select(*keys, time, value).dropDuplicates()
    w = Window.partitionBy(*keys).orderBy(hours_minutes(F.col(time)), F.col(value))
    prev, nxt = F.lag(value).over(w), F.lead(value).over(w)
    v = F.col(value)
    feature = F.when((v > prev) & (v > nxt), F.lit("max")).when((v < prev) & (v < nxt), F.lit("min"))
    return t.withColumn("feature", feature).where(F.col("feature").isNotNull())


def merge_stays(stays: DataFrame, keys: tuple[str, ...] = ("user_id", "location"),
                start: str = "start_hour", minutes: str = "minutes") -> DataFrame:
    """Merge stays while each begins no later than the run's start plus its summed minutes.

    In start order let ``x = start*60 - (minutes of all earlier stays)``. A stay joins the
    current run exactly when its ``x`` does not exceed the run's first ``x``, and that is
    the running maximum, so the running maximum of ``x`` names the run: a prefix sum and a
    prefix maximum, then one aggregation, with no sequential loop.

    The prefixes are computed per ``(keys, start)`` bucket and stitched with a per-bucket
    summary (its minute total and its best ``x``), so a key holding a large share of all
    stays is spread over one task per distinct start.
    """
    k = list(keys)
    w = Window.partitionBy(*k, start).orderBy(minutes)
    local_before = F.coalesce(F.sum(minutes).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = stays.withColumn("_lx", F.col(start).cast("long") * 60 - local_before)
    rows = rows.withColumn("_lmax", F.max("_lx").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    summary = rows.groupBy(*k, start).agg(F.sum(minutes).alias("_bsum"), F.max("_lx").alias("_bmax"))
    wb = Window.partitionBy(*k).orderBy(start)
    offset = F.coalesce(F.sum("_bsum").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    summary = summary.withColumn("_off", offset)
    summary = summary.withColumn("_prior", F.max(F.col("_bmax") - F.col("_off")).over(
        wb.rowsBetween(Window.unboundedPreceding, -1)))
    joined = rows.join(summary.select(*k, start, "_off", "_prior"), [*k, start])
    run = F.greatest(F.col("_lmax") - F.col("_off"), F.coalesce(F.col("_prior"), F.col("_lmax") - F.col("_off")))
    return (joined.withColumn("_run", run)
            .groupBy(*k, "_run")
            .agg(F.min(start).alias(start), F.sum(minutes).cast("long").alias(minutes))
            .select(*k, start, minutes))


def repeat_rows(df: DataFrame, count: str, chunk: int = 100_000) -> DataFrame:
    """Each row repeated ``count`` times, generated in chunks spread over tasks.

    A row with a huge count first becomes ``ceil(count/chunk)`` chunk rows, which are
    redistributed before each expands, so no task generates one huge group alone.
    """
    chunks = df.withColumn("_c", F.explode(F.sequence(F.lit(0).cast("long"),
                                                      F.floor((F.col(count) - 1) / chunk).cast("long"))))
    size = F.least(F.lit(chunk).cast("long"), F.col(count) - F.col("_c") * chunk)
    spread = chunks.withColumn("_n", size).repartition("_c", *[c for c in df.columns if c != count])
    return (spread.withColumn("_k", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"))))
            .drop("_c", "_n", "_k"))


def date_segments(periods: DataFrame, start: str, end: str) -> DataFrame:
    """Pool all start and end dates (duplicates kept), sort them and pair each with the next.

    The last date pairs with itself, and a date occurring ``n`` times yields ``n-1``
    self-pairs plus one pair with the next distinct date. The dates are reduced to
    ``(date, n)`` first, a table bounded by the calendar span, and only then ordered.
    """
    pooled = periods.select(F.explode(F.array(F.col(start), F.col(end))).alias("seg_date"))
    counts = pooled.where(F.col("seg_date").isNotNull()).groupBy("seg_date").agg(F.count("*").alias("_n"))
    nxt = F.lead("seg_date").over(Window.orderBy("seg_date"))
    counts = counts.withColumn("_next", F.coalesce(nxt, F.col("seg_date")))
    forward = counts.select("seg_date", F.col("_next").alias("next_date"))
    same = counts.where(F.col("_n") > 1).select("seg_date", (F.col("_n") - 1).alias("_n"))
    selfs = repeat_rows(same, "_n").select("seg_date", F.col("seg_date").alias("next_date"))
    return forward.unionByName(selfs)


def with_global_position(df: DataFrame, order: list[Column], name: str = "pos",
                         partitions: int | None = None, seed: int = 17) -> DataFrame:
    """Add ``name`` = 1..N following ``order`` over the whole DataFrame.

    The rows are range-partitioned on ``order`` plus a random tie-breaker, so long runs of
    equal keys still split across partitions; the sorted partitions are checkpointed to the
    session's checkpoint folder, which fixes partition contents for counting and numbering
    and cuts the lineage; writing the checkpoint re-sorts from the range shuffle's stored
    output rather than rescanning. Only one count per partition reaches the driver side.
    """
    spark = df.sparkSession
    work_root(spark)  # sets the checkpoint folder where the session has none yet
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tie = F.rand(seed)
    keyed = df.withColumn("_tie", tie)
    ranged = keyed.repartitionByRange(n, *order, F.col("_tie")).sortWithinPartitions(*order, F.col("_tie"))
    fixed = ranged.checkpoint(eager=True)
    local = fixed.withColumn("_p", F.spark_partition_id()).withColumn("_i", F.monotonically_increasing_id())
    sizes = local.groupBy("_p").agg(F.count("*").alias("_size"))
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_size").over(
        Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    numbered = local.join(F.broadcast(offsets.select("_p", "_off")), "_p")
    pos = F.col("_off") + (F.col("_i") - F.shiftleft(F.col("_p").cast("long"), 33)) + 1
    return numbered.select(pos.cast("long").alias(name), *df.columns)


def global_rank(values: DataFrame, value: str = "value") -> DataFrame:
    """``(rank, value)`` with ranks 1..N in ascending value; equal values take successive ranks."""
    return with_global_position(values.select(value), [F.col(value).asc()], "rank")
