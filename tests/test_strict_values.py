"""Values on the edge of a format, ties of the shop dimension, and files for small or odd tables."""

import tempfile

from pyspark.sql import functions as F

from tidepool.functions import ipv4_valid
from tidepool.operators import scd, text
from tidepool.plans.sequences import valid_integers
from tidepool.sources.sinks import hadoop_list_files
from tidepool.streaming.actions import parse_actions


def test_trailing_carriage_return_is_no_number_or_address(spark):
    lines = spark.createDataFrame([("numbers/a", "12\r"), ("numbers/a", " 13\t")], "file string, value string")
    assert [r["value"] for r in valid_integers(lines).collect()] == [13]
    ips = spark.createDataFrame([("1.2.3.4\r",), ("1.2.3.4",)], "ip string")
    assert [r[0] for r in ips.select(ipv4_valid(F.col("ip"))).collect()] == [False, True]


def test_action_times_need_a_z(spark):
    # made-up messages for the test
    body = '{"user_id": 1, "click_time": "2024-03-01T10:00:00.000%s", "action": "click", "job_code": 2}'
    rows = spark.createDataFrame([("t", 0, k, body % zone) for k, zone in enumerate(("Z", "+08"))],
                                 "topic string, partition int, offset long, value string")
    good, bad = parse_actions(rows)
    assert good.count() == 1 and [r["offset"] for r in bad.collect()] == [1]


def test_shop_ties_go_to_the_greatest_name_before_the_owner(spark):
    row = dict(shopid=1, areaid=1, shoplevel=1, status=1, createtime="2024-01-01 00:00:00", modifytime="2024-01-02 00:00:00")
    snaps = spark.createDataFrame([dict(row, userid=9, shopname="aa"), dict(row, userid=1, shopname="zz")])
    assert [r["shopname"] for r in scd.latest_per_key(snaps).collect()] == ["zz"]


def test_shop_dimension_table_lasts(spark, sf_dir):
    from tidepool.plans import scd as plans
    from tidepool.sources.sinks import unique_name

    name = unique_name("lasting_shops")
    plans.shop_dim_init(spark, sf_dir, name=name)
    plans.shop_dim_merge(spark, sf_dir, day="2024-03-02", name=name)
    twice = plans.shop_dim_merge(spark, sf_dir, day="2024-03-03", name=name).collect()
    replayed = plans.replayed_dimension(spark, sf_dir, through="2024-03-03").collect()
    assert sorted(map(str, twice)) == sorted(map(str, replayed))
    spark.sql(f"DROP TABLE {name}")


def test_few_rows_still_fill_all_files(spark):
    path = tempfile.mkdtemp(prefix="compact-") + "/out"
    text.compact_files(spark.range(2), path, 4)
    assert len(hadoop_list_files(spark, path, ".parquet")) == 4 and spark.read.parquet(path).count() == 2


def test_empty_export_key_is_not_null(spark):
    path = tempfile.mkdtemp(prefix="export-") + "/out"
    rows = [(1, ""), (2, None), (3, "a/b")]
    text.export_by_key(spark.createDataFrame(rows, "id int, lang string"), "lang", path)
    assert sorted((r["id"], r["lang"]) for r in spark.read.parquet(path).collect()) == rows
