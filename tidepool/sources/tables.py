"""Batch readers. Schemas are always declared, never inferred from data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<base_dir>/<name>.parquet``.

    Filters and projections applied later are pushed into the Parquet scan.
    """
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def scan_text(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Lines of a text file or folder as ``(file, value)``, or ``(file, line_no, value)``.

    Unnumbered reading splits large files across tasks. Numbering lines (from 1 within
    each file) needs a whole file in one task, so ``numbered=True`` reads each file as one
    record and explodes its lines; use it for many modest files, not for one huge file.
    """
    from pyspark.sql import functions as F

    if not numbered:
        return spark.read.text(path).select(F.input_file_name().alias("file"), "value")
    whole = spark.read.text(path, wholetext=True)
    lines = whole.select(F.input_file_name().alias("file"),
                         F.posexplode(F.split(F.regexp_replace("value", r"\n\z", ""), "\n", -1)))
    return lines.select("file", (F.col("pos") + 1).cast("long").alias("line_no"),
                        F.col("col").alias("value"))


def scan_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ",",
                   header: bool = False) -> DataFrame:
    """A comma- or tab-delimited table with a declared schema."""
    return spark.read.csv(path, schema=schema, sep=sep, header=header, mode="PERMISSIVE")


def inline_table(spark: SparkSession, rows: Iterable[tuple], schema: StructType | str) -> DataFrame:
    """A small dataset from literal rows."""
    return spark.createDataFrame(list(rows), schema)


def sql_over_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as temporary view ``name`` and run ``sql`` against it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def create_table(spark: SparkSession, name: str, schema: StructType, location: str,
                 partition_by: list[str] | None = None, fmt: str = "parquet", comment: str | None = None,
                 replace: bool = False) -> None:
    """Create a catalog table over ``location`` with a declared schema.

    With ``replace`` an existing definition is dropped first; being external, its files
    stay where they are.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    note = f" COMMENT '{comment}'" if comment else ""
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING {fmt}{parts}{note} LOCATION '{location}'")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {name}")


def load_file(spark: SparkSession, path: str, schema: StructType, table_path: str, sep: str = ",",
              partition: tuple[str, object] | None = None, overwrite: bool = False) -> None:
    """Load a delimited file into a Parquet table: into one partition (replacing it), or
    appending to (or, with ``overwrite``, replacing) a whole table such as a lookup."""
    from tidepool.sources.sinks import append_table, overwrite_partition, overwrite_table

    rows = scan_delimited(spark, path, schema, sep)
    if partition:
        overwrite_partition(rows, table_path, partition[0], partition[1])
    elif overwrite:
        overwrite_table(rows, table_path)
    else:
        append_table(rows, table_path)
