"""Log jobs over ``log_lines`` and ``ip_ranges``.

Every ingest job returns the typed rows of the valid lines and stores the others, with the
reason, in a table that the caller names; without a name it lies in the session's work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import logs as L
from tidepool.plans._common import output_dir, table
from tidepool.sources.topics import TopicSink, publish


def _ingest(spark: SparkSession, base_dir: str, source: str, parse, label: str, rejects_path: str | None) -> DataFrame:
    """The valid rows of a log; its invalid lines are stored in a new table at ``rejects_path``."""
    rows, rejects = parse(table(spark, base_dir, source))
    rejects.write.mode("errorifexists").parquet(rejects_path or output_dir(spark, f"{label}_rejects"))
    return rows


def _cdn(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.ingest_cdn_log(table(spark, base_dir, "log_lines"))[0]


def ingest_http_log(spark: SparkSession, base_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Typed HTTP requests; malformed lines go to the table ``rejects_path``."""
    return _ingest(spark, base_dir, "log_lines", L.ingest_http_log, "http_log", rejects_path)


def ingest_ip_ranges(spark: SparkSession, base_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Inclusive numeric IP ranges with their city; malformed lines go to the table ``rejects_path``."""
    return _ingest(spark, base_dir, "ip_ranges", L.ingest_ip_ranges, "ip_ranges", rejects_path)


def ip_city_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct client IPs of the HTTP log per city of the IP-range database."""
    return L.ip_city_counts(L.ingest_http_log(table(spark, base_dir, "log_lines"))[0], L.ingest_ip_ranges(table(spark, base_dir, "ip_ranges"))[0])


def ingest_cdn_log(spark: SparkSession, base_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Typed CDN requests in the log's wall-clock time; malformed lines go to the table ``rejects_path``."""
    return _ingest(spark, base_dir, "log_lines", L.ingest_cdn_log, "cdn_log", rejects_path)


def cdn_distinct_ips(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.cdn_distinct_ips(_cdn(spark, base_dir))


def cdn_distinct_ips_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.cdn_distinct_ips_approx(_cdn(spark, base_dir))


def cdn_video_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.cdn_video_stats(_cdn(spark, base_dir), ".mp4")


def cdn_hourly_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.cdn_hourly_stats(_cdn(spark, base_dir))


def ingest_ad_log(spark: SparkSession, base_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Typed ad clicks and impressions; malformed lines go to the table ``rejects_path``."""
    return _ingest(spark, base_dir, "log_lines", L.ingest_ad_log, "ad_log", rejects_path)


def ad_click_impressions(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.ad_click_impressions(L.ingest_ad_log(table(spark, base_dir, "log_lines"))[0])


def publish_clean_log(spark: SparkSession, base_dir: str, sink: TopicSink | None = None) -> DataFrame:
    """Relay lines without their markers, each published as a message without a key."""
    cleaned = L.clean_relay_lines(table(spark, base_dir, "log_lines"))
    target = sink or TopicSink("relay_clean", path=output_dir(spark, "relay_clean_topic"))
    publish(cleaned, target)
    return cleaned


def log_rejects_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected lines per log kind (http, ip_ranges, cdn, ad) and reason, to watch feed quality."""
    lines = table(spark, base_dir, "log_lines")
    return L.rejects_summary({
        "http": L.ingest_http_log(lines)[1],
        "ip_ranges": L.ingest_ip_ranges(table(spark, base_dir, "ip_ranges"))[1],
        "cdn": L.ingest_cdn_log(lines)[1],
        "ad": L.ingest_ad_log(lines)[1],
    })
