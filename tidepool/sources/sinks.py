"""Writers for path-based Parquet tables: partition overwrite, versioned publishing, export.

Tables live in folders (local, HDFS or object store). A partition is the folder
``<table>/<column>=<value>``; replacing one partition never touches the others.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _partition_value(value) -> str:
    return str(value)


def overwrite_partition(df: DataFrame, table_path: str, column: str, value) -> None:
    """Replace partition ``column=value`` of a table with ``df`` (a static overwrite).

    ``df`` may carry ``column``; it is dropped, since the folder name holds it. An empty
    ``df`` leaves an empty partition, so a rerun on a day without rows clears old rows.
    """
    body = df.drop(column) if column in df.columns else df
    target = f"{table_path.rstrip('/')}/{column}={_partition_value(value)}"
    body.write.mode("overwrite").parquet(target)


def spread_by_key(df: DataFrame, key: str) -> DataFrame:
    """Bring the rows of each value of ``key`` together, in tasks of about equal size.

    Adaptive execution measures the shuffled rows: a value with many bytes is written by
    many tasks, and small values share one.
    """
    return df.hint("rebalance", key)


def replace_partitions(df: DataFrame, table_path: str, column: str) -> None:
    """Rewrite exactly the partitions present in ``df`` (dynamic overwrite); others stay.

    Rows are grouped by partition value first (see ``spread_by_key``), so a partition gets
    a few files instead of one per writing task.
    """
    (spread_by_key(df, column).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(column)
       .parquet(table_path))


def read_partitioned(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """Read a partitioned table with a declared schema (partition column included)."""
    return (spark.read.schema(schema)
            .option("basePath", table_path)
            .parquet(table_path))


def overwrite_table(df: DataFrame, table_path: str) -> None:
    """Replace a whole table. ``df`` must not read from ``table_path`` itself."""
    df.write.mode("overwrite").parquet(table_path)


def append_table(df: DataFrame, table_path: str, partition_by: str | None = None) -> None:
    """Append rows to a table."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(table_path)


def publish_version(spark: SparkSession, df: DataFrame, root: str, table: str) -> str:
    """Write ``df`` as a new version folder under ``root`` and point catalog table ``table`` at it.

    Parquet tables cannot be merged into or overwritten while being read; writing a fresh
    folder and then moving the table's location lets readers see either the old version or
    the new one. The old version's files stay.
    """
    path = f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    return path


def export_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True) -> None:
    """Write delimited text (one folder of part files) to a new ``path``."""
    df.write.mode("errorifexists").option("header", str(header).lower()).csv(path, sep=sep)


def hadoop_path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the cluster's file system API."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def hadoop_is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def hadoop_list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Names of the plain files directly inside ``path`` (data files, not markers)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = []
    for st in fs.listStatus(p):
        n = st.getPath().getName()
        if st.isFile() and not n.startswith(("_", ".")) and n.endswith(suffix):
            names.append(n)
    return sorted(names)


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def batch_folders(spark: SparkSession, root: str) -> dict[int, str]:
    """``{batch_id: path}`` of the ``batch_id=<n>`` folders under ``root`` that are complete."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return {}
    out = {}
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("batch_id="):
            path = st.getPath().toString()
            if fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")):
                out[int(name.split("=", 1)[1])] = path
    return out


def latest_batch_folder(spark: SparkSession, root: str, below: int | None = None) -> str | None:
    """The complete ``batch_id=<n>`` folder with the largest ``n`` (below ``below`` if given)."""
    folders = {k: v for k, v in batch_folders(spark, root).items() if below is None or k < below}
    return folders[max(folders)] if folders else None


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared work folder and read it back.

    This cuts the lineage like a checkpoint but computes ``df`` only once; a restarted
    task re-reads the stored files instead of recomputing the plan.
    """
    from tidepool.session import fresh_dir

    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
