"""Log analytics: typed ingestion of HTTP, IP-range, CDN and ad logs with quarantine of
malformed lines, and the traffic reports built on them.

Each ``ingest_*`` takes a DataFrame of raw lines (batch or streaming) and returns
``(rows, rejects)``: the typed rows of valid lines and the other lines with a
``reason``. Parsing is built from ``split``, ``regexp_extract`` and ``try_*`` casts, so a
bad line never fails a job under ANSI mode and no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.columns import field, ipv4_number, ipv4_valid, strip_blanks


def _split_keep_empty(value: str | Column, sep_regex: str) -> Column:
    return F.split(F.col(value) if isinstance(value, str) else value, sep_regex, -1)


def _quarantine(df: DataFrame, reason: Column, keep: list[str], out: list[Column]) -> tuple[DataFrame, DataFrame]:
    tagged = df.withColumn("reason", reason)
    rows = tagged.where(F.col("reason").isNull()).select(*out)
    rejects = tagged.where(F.col("reason").isNotNull()).select(*keep, "reason")
    return rows, rejects


def ingest_http_log(lines: DataFrame, prefix: str = "http/") -> tuple[DataFrame, DataFrame]:
    """Pipe-delimited requests ``request_id|ip|host|path|user_agent|referer|cookie``.

    A line needs at least seven fields (extra ones are ignored) and a dotted IPv4 client
    address with octets 0-255. Empty referer and cookie become null; text is kept as is.
    """
    src = lines.where(F.col("file").startswith(prefix)).withColumn("_f", _split_keep_empty("value", r"\|"))
    ip = field(F.col("_f"), 1)
    reason = (F.when(F.size("_f") < 7, F.lit("fewer than 7 fields"))
              .when(~ipv4_valid(ip), F.lit("client ip is not a dotted IPv4 address")))
    out = [F.col("file"), F.col("line_no"), field(F.col("_f"), 0).alias("request_id"), ip.alias("ip"),
           ipv4_number(ip).alias("ip_num"), field(F.col("_f"), 2).alias("host"),
           field(F.col("_f"), 3).alias("path"), field(F.col("_f"), 4).alias("user_agent"),
           F.nullif(field(F.col("_f"), 5), F.lit("")).alias("referer"),
           F.nullif(field(F.col("_f"), 6), F.lit("")).alias("cookie")]
    return _quarantine(src, reason, ["file", "line_no", "value"], out)


def ingest_ip_ranges(lines: DataFrame, radix: int = 256) -> tuple[DataFrame, DataFrame]:
    """IP-range database lines to inclusive numeric ranges ``(lo, hi, city)``.

    Fields 0 and 1 are the start and end addresses (octets below ``radix``), field 7 the
    city, trimmed, null when empty. Fields 2 and 3, the stored numbers, are not trusted.
    """
    src = lines.withColumn("_f", _split_keep_empty("value", r"\|"))
    a, b = field(F.col("_f"), 0), field(F.col("_f"), 1)
    lo, hi = ipv4_number(a, radix), ipv4_number(b, radix)
    reason = (F.when(F.size("_f") < 8, F.lit("fewer than 8 fields"))
              .when(~ipv4_valid(a, radix), F.lit("bad start address"))
              .when(~ipv4_valid(b, radix), F.lit("bad end address"))
              .when(lo > hi, F.lit("start above end")))
    city = strip_blanks(field(F.col("_f"), 7))
    out = [lo.alias("lo"), hi.alias("hi"), F.nullif(city, F.lit("")).alias("city")]
    return _quarantine(src, reason, ["value"], out)


IP_BITS = 32


def _aligned_blocks(lo: Column, hi: Column, step: int) -> Column:
    """``(bits, block)`` of the fewest blocks that make up ``lo..hi``.

    A block holds the ``2^bits`` numbers whose higher bits are ``block``; ``bits`` is a multiple of ``step``.
    """
    def blocks(bits: int, first: Column, after: Column) -> Column:
        numbered = F.transform(F.sequence(first, after - 1), lambda b: F.struct(F.lit(bits).alias("bits"), b.alias("block")))
        return F.when(first < after, numbered).otherwise(F.array().cast("array<struct<bits:int,block:bigint>>"))

    parts = []
    for bits in range(0, IP_BITS + 1, step):
        first, after = F.shiftright(lo + ((1 << bits) - 1), bits), F.shiftright(hi + 1, bits)
        # What the next larger blocks cover is left to them.
        wide_first = F.shiftleft(F.shiftright(first + ((1 << step) - 1), step), step)
        wide_after = F.shiftleft(F.shiftright(after, step), step)
        nothing_wider = (wide_first >= wide_after) if bits + step <= IP_BITS else F.lit(True)
        parts += [blocks(bits, first, F.when(nothing_wider, after).otherwise(wide_first)),
                  blocks(bits, F.when(nothing_wider, after).otherwise(wide_after), after)]
    return F.concat(*parts)


def ip_city_counts(requests: DataFrame, ranges: DataFrame, step: int = 4) -> DataFrame:
    """Distinct client IPs per city; an IP counts once per range containing it (inclusive).

    A range join as an equi-join: every range is cut into aligned blocks, few however wide it
    is, and every IP looks up the one block of each size that it lies in. Blocks of a range
    don't overlap, so no pair repeats and no bound is left to test. Larger ``step`` means fewer
    sizes to look up and more blocks a range. Adaptive execution broadcasts the blocks when they are few.
    """
    sizes = F.array(*[F.lit(bits) for bits in range(0, IP_BITS + 1, step)])
    ips = (requests.select("ip_num").where(F.col("ip_num").isNotNull()).distinct()
           .select("ip_num", F.explode(sizes).alias("bits"))
           .select("bits", F.expr("shiftright(ip_num, bits)").alias("block")))
    blocks = (ranges.where(F.col("city").isNotNull())
              .select("city", F.explode(_aligned_blocks(F.col("lo"), F.col("hi"), step)).alias("b")).select("city", "b.*"))
    return ips.join(blocks, ["bits", "block"]).groupBy("city").agg(F.count("*").alias("ip_count"))


_CDN_TIME = r"^\[[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def ingest_cdn_log(lines: DataFrame, prefix: str = "cdn/") -> tuple[DataFrame, DataFrame]:
    """Space-delimited CDN lines ``ip cache rt [time zone] "method url proto" status bytes ...``.

    A line needs at least 12 fields and field 3 as ``[dd/MMM/yyyy:HH:mm:ss``. The time is
    kept as the written wall-clock reading (the zone field is ignored).
    """
    src = lines.where(F.col("file").startswith(prefix)).withColumn("_f", _split_keep_empty("value", " "))
    t = field(F.col("_f"), 3)
    ts = F.try_to_timestamp(F.substring(t, 2, 100), F.lit("dd/MMM/yyyy:HH:mm:ss"))
    reason = (F.when(F.size("_f") < 12, F.lit("fewer than 12 fields"))
              .when(~F.coalesce(t.rlike(_CDN_TIME), F.lit(False)) | ts.isNull(), F.lit("bad time field")))
    out = [F.col("file"), F.col("line_no"), field(F.col("_f"), 0).alias("ip"),
           field(F.col("_f"), 1).alias("cache_status"), ts.alias("ts"),
           F.regexp_replace(field(F.col("_f"), 5), '^"', "").alias("method"),
           field(F.col("_f"), 6).alias("url"),
           field(F.col("_f"), 8).try_cast("int").alias("status"),
           field(F.col("_f"), 9).try_cast("long").alias("bytes")]
    return _quarantine(src, reason, ["file", "line_no", "value"], out)


def cdn_distinct_ips(log: DataFrame) -> DataFrame:
    return log.agg(F.count_distinct("ip").alias("distinct_ips"))


def cdn_distinct_ips_approx(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct IPs; memory per task is fixed by ``rsd``."""
    return log.agg(F.approx_count_distinct("ip", rsd).cast("double").alias("distinct_ips_est"))


def cdn_video_stats(log: DataFrame, suffix: str = ".mp4") -> DataFrame:
    """Requests and distinct IPs per URL ending in ``suffix`` (case-sensitive)."""
    return (log.where(F.col("url").endswith(suffix))
            .groupBy("url").agg(F.count("*").alias("requests"), F.count_distinct("ip").alias("distinct_ips")))


def cdn_hourly_stats(log: DataFrame) -> DataFrame:
    """Requests and distinct IPs per wall-clock hour."""
    return (log.groupBy(F.date_trunc("hour", "ts").alias("hour_start"))
            .agg(F.count("*").alias("requests"), F.count_distinct("ip").alias("distinct_ips")))


_AD_LINE = r"^(\S+) ([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}) requestURI:([^?\s]*)\??(\S*)"
# The first query parameter named adid, and its value (empty when it has none).
_FIRST_ADID = r"(?:^|&)adid(?:=([^&]*))?(?:&|$)"


def ingest_ad_log(lines: DataFrame, prefix: str = "ad/") -> tuple[DataFrame, DataFrame]:
    """Ad click (``/click``) and impression (``/imp``) lines to ``(ts, kind, adid)``.

    ``adid`` is the value of the first ``adid`` query parameter; it must be a run of
    digits. Any level counts.
    """
    src = lines.where(F.col("file").startswith(prefix))
    shaped = F.col("value").rlike(_AD_LINE)
    day, clock = F.regexp_extract("value", _AD_LINE, 2), F.regexp_extract("value", _AD_LINE, 3)
    path, query = F.regexp_extract("value", _AD_LINE, 4), F.regexp_extract("value", _AD_LINE, 5)
    ts = F.try_to_timestamp(F.concat_ws(" ", day, clock), F.lit("yyyy-MM-dd HH:mm:ss"))
    kind = F.when(path == "/click", F.lit("click")).when(path == "/imp", F.lit("impression"))
    has_adid = query.rlike(_FIRST_ADID)
    adid_text = F.regexp_extract(query, _FIRST_ADID, 1)
    adid = F.when(adid_text.rlike(r"^[0-9]+$"), adid_text.try_cast("long"))
    reason = (F.when(~shaped, F.lit("not a request line"))
              .when(ts.isNull(), F.lit("bad time"))
              .when(kind.isNull(), F.lit("unknown path"))
              .when(~has_adid, F.lit("no adid"))
              .when(adid.isNull(), F.lit("adid is not a number")))
    out = [F.col("file"), F.col("line_no"), ts.alias("ts"), kind.alias("kind"), adid.alias("adid")]
    return _quarantine(src, reason, ["file", "line_no", "value"], out)


def ad_click_impressions(ads: DataFrame) -> DataFrame:
    """``(adid, clicks, impressions)`` in one aggregation; a missing side counts 0."""
    return ads.groupBy("adid").agg(F.count_if(F.col("kind") == "click").alias("clicks"),
                                   F.count_if(F.col("kind") == "impression").alias("impressions"))


MARKER = "<<<!>>>"


def clean_relay_lines(lines: DataFrame, prefix: str = "relay/", marker: str = MARKER) -> DataFrame:
    """Relay lines with every occurrence of the marker removed; nothing else changes."""
    return (lines.where(F.col("file").startswith(prefix))
            .select("file", "line_no", F.replace(F.col("value"), F.lit(marker), F.lit("")).alias("value")))


def rejects_summary(rejects: dict[str, DataFrame]) -> DataFrame:
    """Rejected lines per log kind and reason, from the rejects of the ingest jobs."""
    parts = [df.select(F.lit(kind).alias("kind"), "reason") for kind, df in rejects.items()]
    allr = parts[0]
    for p in parts[1:]:
        allr = allr.unionByName(p)
    return allr.groupBy("kind", "reason").agg(F.count("*").alias("lines"))
