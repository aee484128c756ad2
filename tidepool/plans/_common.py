"""Shared plumbing of the ready-made jobs: table access and output folders."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from tidepool.session import ensure_utc, fresh_dir
from tidepool.sources.sinks import overwrite_partition, read_partitioned
from tidepool.sources.tables import read_table


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base_dir, name)


def output_dir(spark: SparkSession, label: str) -> str:
    return fresh_dir(spark, label)


def write_day_partition(spark: SparkSession, df: DataFrame, table_path: str, column: str,
                        value) -> DataFrame:
    """Overwrite one partition and return what that partition holds afterwards."""
    from pyspark.sql import functions as F

    schema = df.schema
    overwrite_partition(df, table_path, column, value)
    back = read_partitioned(spark, table_path, schema).where(F.col(column) == F.lit(value))
    return back.select(*df.columns)


def as_date(value: str | _dt.date) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(value)
