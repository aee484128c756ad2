"""Jobs checked by their laws: sampling, estimates, exports, compaction and partition reruns."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tidepool.plans import logs, members, text
from tidepool.sources.sinks import hadoop_list_files
from tests.compare import duck_views
from tidepool.plans import reference_sql


def test_sample_members_laws(spark, sf_dir, odd_dir):
    for base in (sf_dir, odd_dir):
        profiles = spark.read.parquet(os.path.join(base, "member_profiles.parquet"))
        a = members.sample_members(spark, base).collect()
        b = members.sample_members(spark, base).collect()
        ids = [r.user_id for r in a]
        assert len(ids) == len(set(ids)) == min(100, profiles.select("user_id").distinct().count())
        assert sorted(map(tuple, a)) == sorted(map(tuple, b))
        assert spark.createDataFrame(a, profiles.schema).exceptAll(profiles).count() == 0
        other = {r.user_id for r in members.sample_members(spark, base, seed=1).collect()}
        assert other != set(ids) or len(ids) == profiles.count()


def test_approximate_counts_within_five_percent(spark, sf_dir):
    exact = {r.dt: r.active_users for r in members.daily_active_users(spark, sf_dir).collect()}
    est = {r.dt: r.active_users_est for r in members.daily_active_users_approx(spark, sf_dir).collect()}
    assert exact.keys() == est.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    e = logs.cdn_distinct_ips(spark, sf_dir).collect()[0][0]
    a = logs.cdn_distinct_ips_approx(spark, sf_dir).collect()[0][0]
    assert abs(a - e) <= 0.05 * e


def test_compact_files_writes_exactly_n_files(spark, sf_dir):
    dest = tempfile.mkdtemp(prefix="compact-") + "/out"
    back = text.compact_files(spark, sf_dir, 4, dest)
    assert len(hadoop_list_files(spark, dest, ".parquet")) == 4
    src = spark.read.parquet(os.path.join(sf_dir, "browse_log.parquet"))
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_export_by_key_one_gzip_folder_per_language(spark, odd_dir):
    dest = tempfile.mkdtemp(prefix="export-") + "/out"
    back = text.export_by_key(spark, odd_dir, dest=dest)
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    assert back.exceptAll(docs).count() == 0 and docs.exceptAll(back).count() == 0
    langs = {r.lang for r in docs.select("lang").distinct().collect()}
    folders = {n for n in os.listdir(dest) if n.startswith("export_key=")}
    assert len(folders) == len(langs)
    for folder in folders:
        files = [f for f in os.listdir(os.path.join(dest, folder)) if f.endswith(".parquet")]
        assert files and all(".gz." in f for f in files)
        value = folder.split("=", 1)[1]
        got = {v for f in files
               for v in pq.ParquetFile(os.path.join(dest, folder, f)).read(columns=["doc_id"]).column(0).to_pylist()}
        want_lang = None if value == "none" else value[1:]
        want = {r.doc_id for r in docs.where(F.col("lang").eqNullSafe(F.lit(want_lang))).collect()}
        assert got == want


def test_partition_reruns_replace_and_leave_others(spark, sf_dir):
    path = tempfile.mkdtemp(prefix="import-") + "/t"
    day, other = dt.date(2024, 4, 30), dt.date(2024, 4, 29)
    members.browse_log_import(spark, sf_dir, other, table_path=path)
    first = members.browse_log_import(spark, sf_dir, day, table_path=path).count()
    again = members.browse_log_import(spark, sf_dir, day, table_path=path).count()
    assert first == again > 0
    kept = spark.read.parquet(path).where(F.col("dt") == F.lit(other)).count()
    raw = spark.read.parquet(os.path.join(sf_dir, "browse_log.parquet"))
    assert kept == raw.where(F.col("dt") == F.lit(other)).count()
    empty = members.browse_log_import(spark, sf_dir, dt.date(2030, 1, 1), table_path=path)
    assert empty.count() == 0


def test_streak_partition_rerun_does_not_append(spark, sf_dir):
    path = tempfile.mkdtemp(prefix="streaks-") + "/t"
    a = members.active_streaks_daily(spark, sf_dir, table_path=path).count()
    b = members.active_streaks_daily(spark, sf_dir, table_path=path).count()
    assert a == b == len(duck_views(sf_dir).sql(reference_sql("active_streaks_daily")).fetchall())


def test_a_frequent_key_is_exported_by_many_tasks(spark):
    from tidepool.operators.text import export_by_key

    dest = tempfile.mkdtemp(prefix="export-") + "/out"
    rows = spark.range(0, 4000, 1, 8).select("id", F.sha2(F.col("id").cast("string"), 512).alias("text"), F.lit("en").alias("lang"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        export_by_key(rows, "lang", dest)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    counts = [r["count"] for r in spark.read.parquet(dest).groupBy(F.input_file_name()).count().collect()]
    assert sum(counts) == 4000 and max(counts) <= 1000
