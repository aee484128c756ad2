"""Versioned shop dimension jobs over ``shop_snapshots``."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import orders as O
from tidepool.operators import scd as D
from tidepool.plans._common import as_date, output_dir, table
from tidepool.sources.sinks import hadoop_path_exists, publish_version
from tidepool.sources.sinks import unique_name

BASE = "2024-03-01"


def _extract(spark: SparkSession, base_dir: str, day: str) -> DataFrame:
    return table(spark, base_dir, "shop_snapshots").where(F.col("dt") == F.lit(day))


def _changes(spark: SparkSession, base_dir: str, day: str) -> DataFrame:
    return D.latest_per_key(_extract(spark, base_dir, day))


def shop_dim_init(spark: SparkSession, base_dir: str, day: str = BASE, name: str | None = None) -> DataFrame:
    """First load: one open version per shop from the day's full extract, stored as the
    current dimension table ``name`` (a new one if not given)."""
    dim = D.scd2_init(_extract(spark, base_dir, day))
    name = name or unique_name("shop_dim")
    publish_version(spark, dim.select(*D.DIM_COLS), output_dir(spark, "shop_dim"), name)
    return spark.table(name)


def shop_dim_merge(spark: SparkSession, base_dir: str, base: str = BASE, day: str = "2024-03-02",
                   name: str | None = None) -> DataFrame:
    """Daily upsert: apply ``day``'s changes to the dimension table ``name``.

    Without a stored table of that name the dimension is first loaded from ``base``.

    The new state is written as a new version and then made the current table; rejected
    changes are stored next to it with their reason.
    """
    root = output_dir(spark, "shop_dim")
    stored = name is not None and spark.catalog.tableExists(name)
    dim = spark.table(name) if stored else D.scd2_init(_extract(spark, base_dir, base))
    merged, rejected = D.scd2_merge(dim, _changes(spark, base_dir, day))
    rejected.write.mode("errorifexists").parquet(f"{root}/rejected/dt={day}")
    name = name or unique_name("shop_dim")
    publish_version(spark, merged.select(*D.DIM_COLS), root, name)
    return spark.table(name)


_STORED = ("shopid long, userid long, areaid int, shopname string, shoplevel tinyint, status tinyint, "
           "createtime string, modifytime string, start_date date, end_date date, day string, kind string")


def _stored(spark: SparkSession, root: str, day: str) -> DataFrame:
    return spark.read.schema(_STORED).option("basePath", root).parquet(root).where(F.col("day") <= day)


def _open_versions(spark: SparkSession, root: str, day: str, of: DataFrame | None = None, listed: str | None = None) -> DataFrame:
    """The version open after ``day`` of each shop, or of the shops in ``of``: from the last full listing, or from the
    last day after it that changed the shop. ``listed`` is the day of that listing, if it is known."""
    stored = _stored(spark, root, day)
    listed = listed or stored.where("kind = 'full'").agg(F.max("day")).first()[0]
    rows = stored.where(((F.col("kind") == "full") & (F.col("day") == listed)) | ((F.col("kind") == "open") & (F.col("day") > listed)))
    if of is not None:
        rows = rows.join(of.select("shopid"), "shopid", "left_semi")
    return rows.groupBy("shopid").agg(F.max_by(F.struct(*D.DIM_COLS), "day").alias("v")).select("v.*")


def replay(spark: SparkSession, base_dir: str, base: str = BASE, through: str = "2024-04-30",
           state_root: str | None = None, full_every: int = 30) -> str:
    """Build the dimension from the ``base`` extract and every later extract up to ``through``.

    ``<state_root>/day=<dt>`` stores what a day changed, and nothing about other shops: new open versions
    (``kind=open``), versions that it closed (``closed``) and changes that it rejected (``rejected``). Readers
    merge these; every ``full_every`` days all open versions are listed anew (``full``), so they never merge more
    days than that. Complete days are skipped, so a stopped replay resumes after the last one. Returns the state
    folder, for ``replayed_state``.
    """
    root = state_root or output_dir(spark, "shop_dim_replay")
    snaps = table(spark, base_dir, "shop_snapshots")
    days = [str(r[0]) for r in snaps.select("dt").distinct()
            .where((F.col("dt") > F.lit(base)) & (F.col("dt") <= F.lit(through))).orderBy("dt").collect()]
    if not any(hadoop_path_exists(spark, f"{root}/day={base}/{done}") for done in ("_SUCCESS", "kind=full/_SUCCESS")):
        D.scd2_init(_extract(spark, base_dir, base)).select(*D.DIM_COLS).write.mode("overwrite").parquet(f"{root}/day={base}/kind=full")
    before = listed = base
    for number, day in enumerate(days, 1):
        if not hadoop_path_exists(spark, f"{root}/day={day}/_SUCCESS"):
            changes = D.latest_per_key(snaps.where(F.col("dt") == F.lit(day)))
            (D.merge_day(_open_versions(spark, root, before, changes, listed), changes).write.mode("overwrite").partitionBy("kind")
             .parquet(f"{root}/day={day}"))
        if number % full_every == 0:
            if not hadoop_path_exists(spark, f"{root}/day={day}/kind=full/_SUCCESS"):
                _open_versions(spark, root, day, None, listed).write.mode("overwrite").parquet(f"{root}/day={day}/kind=full")
            listed = day
        before = day
    return root


def replayed_state(spark: SparkSession, root: str, day: str) -> DataFrame:
    """The dimension at the end of load day ``day``, from the folder that ``replay`` filled."""
    closed = _stored(spark, root, day).where("kind = 'closed'").select(*D.DIM_COLS)
    return closed.unionByName(_open_versions(spark, root, day))


def replay_further(spark: SparkSession, base_dir: str, root: str, day: str) -> DataFrame:
    """The dimension at the end of load ``day``, from the replay kept in ``root``, which goes on from its last day.

    A new replay starts with all earlier loads, merged in one pass. So does the answer for a day before its start.
    """
    if not hadoop_path_exists(spark, root):
        before = table(spark, base_dir, "shop_snapshots").where(F.col("dt") < F.lit(day)).agg(F.max("dt")).first()[0]
        dim = replayed_dimension(spark, base_dir, through=str(before or day))
        kind = F.when(F.col("end_date") == F.lit(D.OPEN_END), "full").otherwise("closed")
        dim.withColumn("kind", kind).write.mode("overwrite").partitionBy("kind").parquet(f"{root}/day={before or day}")
    start = _stored(spark, root, "9999").where("kind = 'full'").agg(F.min("day")).first()[0]
    if start is None or day < start:
        return replayed_dimension(spark, base_dir, through=day)
    return replayed_state(spark, replay(spark, base_dir, start, day, root), day)


def _one_pass(spark: SparkSession, base_dir: str, base: str, through: str) -> tuple[DataFrame, DataFrame]:
    snaps = table(spark, base_dir, "shop_snapshots")
    dim0 = D.scd2_init(_extract(spark, base_dir, base)).select(*D.DIM_COLS)
    later = snaps.where((F.col("dt") > F.lit(base)) & (F.col("dt") <= F.lit(through)))
    return D.scd2_apply(dim0, D.latest_per_key(later, load="dt"))


def replayed_dimension(spark: SparkSession, base_dir: str, base: str = BASE,
                       through: str = "2024-04-30") -> DataFrame:
    """The replayed dimension computed in one pass, for jobs that only read it."""
    return _one_pass(spark, base_dir, base, through)[0].select(*D.DIM_COLS)


def shop_dim_replay(spark: SparkSession, base_dir: str, base: str = BASE, through: str = "2024-04-30") -> DataFrame:
    """The dimension after replaying every daily extract in load order, persisted per day."""
    return replayed_state(spark, replay(spark, base_dir, base, through), through)


def shop_dim_rejects(spark: SparkSession, base_dir: str, base: str = BASE, through: str = "2024-04-30") -> DataFrame:
    """The daily changes that the replay sets aside, as they are older than their shop's open version."""
    rejected = _one_pass(spark, base_dir, base, through)[1]
    return rejected.select(*D.SHOP_ATTRS, F.to_date("dt").alias("dt"), F.col("start_date").alias("version_date"),
                           "open_start", "reason")


def shop_dim_rollback(spark: SparkSession, base_dir: str, to_date: _dt.date | str = "2024-04-15",
                      name: str | None = None) -> DataFrame:
    """The dimension rolled back to the end of ``to_date`` and stored as the current table ``name``.

    Without a stored table of that name the replayed dimension is rolled back.
    """
    stored = name is not None and spark.catalog.tableExists(name)
    dim = spark.table(name) if stored else replayed_dimension(spark, base_dir)
    rolled = D.scd2_rollback(dim, as_date(to_date))
    name = name or unique_name("shop_dim")
    publish_version(spark, rolled, output_dir(spark, "shop_dim_rollback"), name)
    return spark.table(name)


def shop_dim_as_of(spark: SparkSession, base_dir: str, on_date: _dt.date | str = "2024-04-01") -> DataFrame:
    """The version of each shop valid on ``on_date``."""
    return D.scd2_as_of(replayed_dimension(spark, base_dir), as_date(on_date))


def order_amount_by_area(spark: SparkSession, base_dir: str, year: int = 2024) -> DataFrame:
    """Orders per shop area, each order placed in the shop version valid on its date."""
    dim = replayed_dimension(spark, base_dir)
    return O.order_amount_by_area(table(spark, base_dir, "trade_orders"), dim, year)
