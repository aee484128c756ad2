"""Session helpers: a tuned local session, UTC pinning and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tidepool") -> SparkSession:
    """A session with the settings every tidepool job expects.

    Adaptive execution re-plans joins and shuffle sizes at run time (skew splitting,
    broadcast of sides measured small); the session zone is UTC because every date in
    the data model is a UTC calendar date.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "static")
        .getOrCreate()
    )


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, so ``to_date`` yields UTC calendar dates."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and lineage cuts.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without one gets a
    fresh folder of its own, which then also becomes its checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="tidepool-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the work root, one per job run."""
    return f"{work_root(spark)}/tidepool/{label}-{uuid.uuid4().hex[:12]}"
