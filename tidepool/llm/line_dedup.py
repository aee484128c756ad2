"""Removal of a site's boilerplate lines by how many of its pages carry them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.frames import with_columns_replaced
from tidepool.sources.sinks import materialize


def _line_key(line):
    return F.xxhash64(F.trim(line))


def boilerplate_lines(docs: DataFrame, site: str, text: str, max_ratio: float, min_pages: int) -> DataFrame:
    """``(site, keys)``: the hashed lines found on more than ``max_ratio`` of a site's pages.

    Pages of a site with identical text count once, so a page that was crawled many times
    doesn't turn its own content into boilerplate. A site's list is short by construction:
    at most its mean number of lines a page, divided by ``max_ratio``.
    """
    lines = F.filter(F.split(F.col(text), "\n"), lambda x: F.trim(x) != "")
    pages = (docs.where(F.col(site).isNotNull() & F.col(text).isNotNull())
             .select(F.col(site).alias("site"), F.xxhash64(text).alias("page"),
                     F.array_distinct(F.transform(lines, _line_key)).alias("lines"))
             .dropDuplicates(["site", "page"]))
    # A null line stands for the page itself: its count is the site's number of pages.
    counts = (pages.select("site", F.explode(F.concat("lines", F.array(F.lit(None).cast("long")))).alias("line"))
              .groupBy("site", "line").agg(F.count("*").alias("pages"))
              .where(F.col("line").isNull() | (F.col("pages") >= min_pages)))
    counts = materialize(counts, "site-lines")
    totals = counts.where(F.col("line").isNull()).select("site", F.col("pages").alias("total"))
    return (counts.where(F.col("line").isNotNull()).join(totals, "site")
            .where(F.col("pages") > F.col("total") * max_ratio)
            .groupBy("site").agg(F.collect_list("line").alias("keys")))


def drop_boilerplate(docs: DataFrame, site: str = "source", text: str = "text",
                     max_ratio: float = 0.01, min_pages: int = 5) -> DataFrame:
    """``docs`` with each text freed of its site's boilerplate lines, plus ``n_lines`` and ``n_dropped``.

    A line, trimmed of blanks at its ends, goes from every page of the site when more than
    ``max_ratio`` of the site's pages, and at least ``min_pages``, carry it. No row is
    dropped: a page of nothing but boilerplate keeps an empty text. A null text stays null
    and counts no lines; rows without a site stay as they are. Blank lines stay.
    """
    listed = boilerplate_lines(docs, site, text, max_ratio, min_pages) \
        .select(F.col("site").alias("__site__"), F.col("keys").alias("__keys__"))
    joined = docs.join(listed, F.col(f"`{site}`") == F.col("__site__"), "left")
    lines = F.split(F.col(f"`{text}`"), "\n")
    kept = F.when(F.col("__keys__").isNull(), lines).otherwise(
        F.filter(lines, lambda x: ~F.array_contains("__keys__", _line_key(x))))
    n_lines = F.coalesce(F.size(lines), F.lit(0))
    cleaned = with_columns_replaced(joined.withColumn("__kept__", kept), {
        text: F.array_join("__kept__", "\n"),
        "n_lines": F.when(F.col(f"`{text}`").isNull(), 0).otherwise(n_lines),
        "n_dropped": F.when(F.col(f"`{text}`").isNull(), 0).otherwise(n_lines - F.size("__kept__"))})
    names = [*docs.columns, *[c for c in ("n_lines", "n_dropped") if c not in docs.columns]]
    return cleaned.select(*[F.col(f"`{c}`") for c in names])
