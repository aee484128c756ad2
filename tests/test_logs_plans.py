"""Log parsing on small built lines, and plan shapes that matter at scale."""

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tidepool.operators import logs as L
from tidepool.plans import logs as plans
from tidepool.plans.registry import JOBS

LINES = "file string, line_no long, value string"


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINES)


def test_ad_counts_take_the_first_ad_id(spark):
    # made-up ad log lines for the test: ad 7 has two clicks and three impressions, ad 8 a click, ad 9 an impression
    def line(n, kind, query):
        return (f"ad/{kind}-1.log", n, f"INFO 2024-04-0{n % 9 + 1} 08:15:00 requestURI:/{kind}?{query}")

    rows = [line(1, "click", "adid=7&page=3&adid=900"), line(2, "click", "page=3&adid=7"), line(3, "click", "adid=8"),
            line(4, "imp", "adid=7"), line(5, "imp", "adid=7&adid=8"), line(6, "imp", "slot=top&adid=7"), line(7, "imp", "adid=9&slot=top"),
            line(8, "imp", "slot=top"), line(9, "other", "adid=7")]
    ads, rejects = L.ingest_ad_log(_lines(spark, rows))
    assert sorted(tuple(r) for r in L.ad_click_impressions(ads).collect()) == [(7, 2, 3), (8, 1, 0), (9, 0, 1)]
    assert sorted(r.line_no for r in rejects.collect()) == [8, 9]


def test_http_ip_city_counts_with_inclusive_bounds(spark):
    # made-up request lines and ranges for the test
    reqs = [("http/a", i, f"r{i}|{ip}|h|/p|ua||") for i, ip in
            enumerate(["1.0.0.0", "1.0.0.255", "1.0.0.7", "1.0.0.7", "2.0.0.1", "1.0.0.300", "9.9.9.9"])]
    reqs.append(("http/a", 99, "short|1.0.0.1"))
    ranges = spark.createDataFrame(
        [("1.0.0.0|1.0.0.255|x|x|AS|C|P|Fuzhou|d|isp|1|C|CC|1|1",),
         ("1.0.0.7|1.0.0.7|x|x|AS|C|P|Fuzhou|d|isp|1|C|CC|1|1",),
         ("2.0.0.0|2.0.255.255|x|x|AS|C|P| Xiamen |d|isp|1|C|CC|1|1",),
         ("3.0.0.0|2.0.0.0|x|x|AS|C|P|Bad|d|isp|1|C|CC|1|1",), ("",), ("4.0.0.0|4.0.0.1",)], "value string")
    http, rejects = L.ingest_http_log(_lines(spark, reqs))
    rng, rng_rejects = L.ingest_ip_ranges(ranges)
    got = sorted(tuple(r) for r in L.ip_city_counts(http, rng).collect())
    assert got == [("Fuzhou", 4), ("Xiamen", 1)]
    assert sorted(r.line_no for r in rejects.collect()) == [5, 99]
    assert rng_rejects.count() == 3
    row = http.where("line_no = 0").collect()[0]
    assert row.referer is None and row.cookie is None and row.ip_num == 1 << 24


def test_ip_ranges_of_any_width_match_brute_force(spark):
    random.seed(5)
    top = (1 << 32) - 1
    ranges = [(0, top), (0, 0), (top, top), (1, top - 1), (15, 16), (16, 31)]
    for _ in range(60):
        lo = random.randrange(top)
        ranges.append((lo, min(top, lo + random.randrange(1 << random.randrange(1, 32)))))
    ips = {0, 1, 15, 16, 31, 32, top, top - 1} | {random.randrange(top) for _ in range(200)} | {n for r in ranges for n in r}
    requests = spark.createDataFrame([(i,) for i in ips] * 2 + [(None,)], "ip_num long")
    cities = spark.createDataFrame([(lo, hi, f"c{k % 50}") for k, (lo, hi) in enumerate(ranges)] + [(0, top, None)],
                                   "lo long, hi long, city string")
    want = {}
    for k, (lo, hi) in enumerate(ranges):
        want[f"c{k % 50}"] = want.get(f"c{k % 50}", 0) + sum(lo <= i <= hi for i in ips)
    for step in (1, 4, 8):
        assert {r.city: r.ip_count for r in L.ip_city_counts(requests, cities, step).collect()} == want
    whole = spark.range(1).select(F.size(L._aligned_blocks(F.lit(0).cast("long"), F.lit(top).cast("long"), 4))).first()[0]
    assert whole == 1


def test_cdn_sample(spark):
    # made-up CDN access lines for the test
    fmt = '{ip} HIT 102 [15/Feb/2017:11:17:23 +0800] "GET {url} HTTP/1.1" 200 {b} "-" "agent"'
    rows = [("cdn/a", i, fmt.format(ip=ip, url=u, b=b)) for i, (ip, u, b) in enumerate([
        ("1.1.1.1", "http://x/v/a.mp4", "100"), ("1.1.1.1", "http://x/v/a.mp4", "-"),
        ("2.2.2.2", "http://x/v/a.MP4", "5"), ("3.3.3.3", "http://x/v/a.mp4?t=1", "7")])]
    rows.append(("cdn/a", 9, "4.4.4.4 HIT 1 [15/Foo/2017:11:17:23"))
    log, rejects = L.ingest_cdn_log(_lines(spark, rows))
    assert [tuple(r) for r in L.cdn_video_stats(log).collect()] == [("http://x/v/a.mp4", 2, 1)]
    hours = [tuple(r) for r in L.cdn_hourly_stats(log).collect()]
    assert len(hours) == 1 and hours[0][1:] == (4, 3) and hours[0][0].hour == 11
    assert rejects.count() == 1 and log.where("line_no = 1").collect()[0].bytes is None


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["ip_city_counts", "knn_classify", "graph_counts", "graph_triplets"])
def test_no_nested_loop_or_cartesian(spark, sf_dir, name):
    plan = _plan(JOBS[name](spark, sf_dir))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("name", ["sessionize", "global_rank", "word_count", "ingest_http_log", "top_pages_per_day",
                                  "merge_stays", "heartbeat_liveness"])
def test_no_python_in_batch_plans(spark, sf_dir, name):
    plan = _plan(JOBS[name](spark, sf_dir))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_streak_scan_receives_the_time_filter(spark, sf_dir):
    from tidepool.operators.members import active_streaks
    import datetime as dt

    clicks = spark.read.parquet(f"{sf_dir}/browse_log.parquet")
    plan = _plan(active_streaks(clicks, dt.date(2024, 4, 30)))
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(click_time), GreaterThanOrEqual(click_time" in plan


def test_rejects_and_rows_partition_every_line(spark, sf_dir, odd_dir):
    from tidepool.plans import logs as PL

    for base in (sf_dir, odd_dir):
        lines = spark.read.parquet(f"{base}/log_lines.parquet")
        summary = {(r.kind, r.reason): r.lines for r in PL.log_rejects_summary(spark, base).collect()}
        for kind, job, prefix in [("http", L.ingest_http_log, "http/"), ("cdn", L.ingest_cdn_log, "cdn/"),
                                  ("ad", L.ingest_ad_log, "ad/")]:
            rows, _ = job(lines)
            rejected = sum(v for (k, _), v in summary.items() if k == kind)
            assert rows.count() + rejected == lines.where(lines.file.startswith(prefix)).count()
        ranges = spark.read.parquet(f"{base}/ip_ranges.parquet")
        kept, _ = L.ingest_ip_ranges(ranges)
        assert kept.count() + sum(v for (k, _), v in summary.items() if k == "ip_ranges") == ranges.count()


def test_rejects_are_where_the_caller_wants_them(spark, sf_dir):
    root = tempfile.mkdtemp(prefix="rejects-")
    want = {r[0]: r[1] for r in plans.log_rejects_summary(spark, sf_dir).groupBy("kind").sum("lines").collect()}
    for log, job in (("http", plans.ingest_http_log), ("ip_ranges", plans.ingest_ip_ranges), ("cdn", plans.ingest_cdn_log),
                     ("ad", plans.ingest_ad_log)):
        job(spark, sf_dir, f"{root}/{log}")
        stored = spark.read.parquet(f"{root}/{log}")
        assert stored.count() == want[log] > 0 and stored.where("reason is null").count() == 0
