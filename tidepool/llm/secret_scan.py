"""Secret detection by fixed patterns and by character Markov models.

Two first-order Markov models over printable characters are learned from labelled strings:
one of random strings such as keys and tokens, one of ordinary identifiers and words. A long
string in a text is a secret when the random model explains its character pairs better by
more than a threshold on the log-likelihood ratio.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.frames import with_columns_replaced

#: Kinds in their order: name, pattern, group whose length counts, least length.
PATTERNS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
RANDOM = "random"
LONG = r"[A-Za-z0-9+/_=-]{20,}"
FIRST, WIDTH = 32, 95  # printable ASCII


def _spans(text: Column, kind: str, order: int, pattern: str, group: int, least: int) -> Column:
    """``(start, order, kind, end, value)`` of the leftmost non-overlapping matches that are long enough."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    # What lies between the matches tells where each one starts.
    steps = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"), found.alias("match"),
                         values.alias("value"))

    def walk(state, x):
        start = state["at"] + x["gap"]
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), end.alias("end"),
                        x["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(x["value"]) >= least, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int,value:string>>")
    walked = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), walk)["spans"]
    return F.when(text.rlike(pattern), walked).otherwise(none)


def _pair_codes(value: Column) -> Column:
    """Every two neighbouring characters of an ASCII string as one number."""
    def code(i):
        return F.ascii(F.substring(value, i, F.lit(1))) - FIRST
    return F.transform(F.sequence(F.lit(1), F.length(value) - 1), lambda i: code(i) * WIDTH + code(i + 1))


def train(labelled: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character pair, from ``labelled`` (``value``, ``is_random``).

    Strings with other than printable ASCII characters, short of two, or without label
    teach nothing; without any strings all ratios are 0. The driver receives at most one
    count a pair and label.
    """
    usable = labelled.where(F.col("value").rlike(r"^[\x20-\x7E]{2,}$") & F.col("is_random").isNotNull())
    counted = (usable.select("is_random", F.explode(_pair_codes(F.col("value"))).alias("pair"))
               .groupBy("is_random", "pair").agg(F.count("*").alias("n")).collect())
    logs = []
    for label in (True, False):
        own = {r["pair"]: r["n"] for r in counted if r["is_random"] == label}
        single = [0.5] * WIDTH
        for pair, n in own.items():
            single[pair % WIDTH] += n
        # A pair never seen is as likely as its second character alone.
        seen = [own.get(pair, 0) + 2 * single[pair % WIDTH] / sum(single) for pair in range(WIDTH * WIDTH)]
        rows = [sum(seen[k * WIDTH:(k + 1) * WIDTH]) for k in range(WIDTH)]
        logs.append([math.log(n / rows[k // WIDTH]) for k, n in enumerate(seen)])
    return [a - b for a, b in zip(*logs)]


def find_secrets(docs: DataFrame, ratios: list[float] | None = None, text: str = "text", threshold: float = 15.0) -> DataFrame:
    """``docs`` plus ``secrets``: the spans (``start``, ``order``, ``kind``, ``end``, ``value``) by start.

    Positions count code points, ends are exclusive. With ``ratios`` (see ``train``) strings
    of 20 characters or more that no pattern covers are judged by the Markov models. A null
    or empty text has no secrets; rows are judged one by one.
    """
    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    base = F.concat(*[_spans(content, kind, k, *rest) for k, (kind, *rest) in enumerate(PATTERNS)])
    if ratios is None:
        return with_columns_replaced(docs, {"secrets": F.array_sort(base)})
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    marked = docs.withColumns({"__base__": base, "__long__": _spans(content, RANDOM, len(PATTERNS), LONG, 0, 20)})

    def is_random(s):
        ratio = F.aggregate(_pair_codes(s["value"]), F.lit(0.0), lambda total, pair: total + F.get(table, pair))
        covered = F.exists("__base__", lambda b: (b["start"] < s["end"]) & (b["end"] > s["start"]))
        return ~covered & (ratio > threshold)

    found = F.array_sort(F.concat("__base__", F.filter("__long__", is_random)))
    return with_columns_replaced(marked, {"secrets": found}).drop("__base__", "__long__")


def labelled_strings(docs: DataFrame, key: str = "doc_id", text: str = "text", sample: int = 2000) -> DataFrame:
    """Training strings from texts that hold pattern matches: matched values are random, other words ordinary.

    At most ``sample`` texts are used, the first by a hash of ``key``.
    """
    held = find_secrets(docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
                        .where(F.col("text").rlike("|".join(p for _, p, _, _ in PATTERNS))))
    few = held.where(F.size("secrets") > 0).orderBy(F.xxhash64("key"), "key").limit(sample)
    words = F.filter(F.split("text", r"\s+"), lambda w: ~F.exists("secrets", lambda s: F.contains(w, s["value"]) | F.contains(s["value"], w)))
    return few.select(F.explode(F.concat(
        F.transform("secrets", lambda s: F.struct(s["value"].alias("value"), F.lit(True).alias("is_random"))),
        F.transform(words, lambda w: F.struct(w.alias("value"), F.lit(False).alias("is_random"))))).alias("x")).select("x.*")
