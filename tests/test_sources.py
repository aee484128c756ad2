"""Readers and writers round-trip their rows."""

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidepool.sources import (create_table, inline_table, load_file, publish_version, read_partitioned,
                              scan_text, sql_over_view)


def test_text_scan_numbers_lines_per_file(spark):
    root = tempfile.mkdtemp(prefix="text-")
    for name, body in [("a.txt", "x\n\ny\n"), ("b.txt", "  5\t\nz")]:
        with open(os.path.join(root, name), "w") as f:
            f.write(body)
    got = sorted((os.path.basename(r.file), r.line_no, r.value) for r in scan_text(spark, root, numbered=True).collect())
    assert got == [("a.txt", 1, "x"), ("a.txt", 2, ""), ("a.txt", 3, "y"), ("b.txt", 1, "  5\t"), ("b.txt", 2, "z")]
    assert scan_text(spark, root).count() == 5


def test_load_file_into_partition_and_table(spark):
    root = tempfile.mkdtemp(prefix="load-")
    src = os.path.join(root, "day.tsv")
    with open(src, "w") as f:
        f.write("1\ta\n2\tb\n")
    schema = StructType([StructField("id", LongType()), StructField("v", StringType())])
    table = os.path.join(root, "t")
    load_file(spark, src, schema, table, sep="\t", partition=("dt", "2024-04-30"))
    load_file(spark, src, schema, table, sep="\t", partition=("dt", "2024-04-30"))
    full = StructType(schema.fields + [StructField("dt", StringType())])
    back = read_partitioned(spark, table, full)
    assert sorted(tuple(r) for r in back.collect()) == [(1, "a", "2024-04-30"), (2, "b", "2024-04-30")]
    create_table(spark, "loaded_days", full, table, partition_by=["dt"], comment="daily loads", replace=True)
    assert spark.table("loaded_days").count() == 2


def test_sql_over_view_and_versions(spark):
    df = inline_table(spark, [(1, "a"), (2, "b")], "id long, v string")
    got = sql_over_view(df, "pairs", "SELECT v FROM pairs WHERE id > 1").collect()
    assert [r.v for r in got] == ["b"]
    root = tempfile.mkdtemp(prefix="ver-")
    publish_version(spark, df, root, "pairs_t")
    publish_version(spark, df.where(F.col("id") == 1), root, "pairs_t")
    assert spark.table("pairs_t").count() == 1
    assert len([n for n in os.listdir(root) if n.startswith("v-")]) == 2
