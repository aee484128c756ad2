"""Sanitisation of personal data by how much terms disclose about protected entities.

Patterns find the entities themselves: mail and IP addresses, card and phone numbers. Other
words may give an entity away as well. Over the whole corpus, the share of a word's documents
that hold an entity is an estimate of the entity's probability given the word; words above
the disclosure threshold are removed wherever they occur, also where the entity is absent.

Words that say little by themselves may disclose an entity together. Groups of them are judged
by the same measure, from pairs to larger ones. A group is broken by removing its rarest word
from the documents that hold the whole group.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.decontaminate import words_of
from tidepool.llm.frames import add_in_python, bound_batches, with_columns_replaced
from tidepool.llm.words import find_words, run_codes
from tidepool.sources.sinks import materialize

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TERM = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
SPAN = "struct<kind:string,start:int,end:int>"
MARKS = 1 << 22  # size of the table that rules most words out before the join with the telling ones


def _luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(reversed(digits)):
        total += int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10))
    return total % 10 == 0


def _digits(text: str) -> str:
    return text.translate({32: None, 40: None, 41: None, 43: None, 45: None, 46: None})


def find_entities(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` by kind, then start: the leftmost non-overlapping matches that are valid."""
    found = []
    free = at = 0
    while (at := text.find("@", at)) >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))  # the name reaches back over its allowed characters
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            found.append(("email", start, match.end()))
        free = at = match.end() if match else at + 1
    for run in _DOTTED.finditer(text):
        parts = run.group().split(".")
        start = run.start()
        for k in range(0, len(parts) - 3, 4):
            four = parts[k:k + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                found.append(("ip", start, end))
            start = end + 1
    for match in _CARD.finditer(text):
        digits = _digits(match.group())
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", match.start(), match.end()))
    if "+" in text:
        found += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m.group())) <= 15]
    return found


def _words_outside(text: str, spans: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int]]:
    """``(word in lower case, start, end)`` of the words that touch no entity."""
    taken = sorted((start, end) for _, start, end in spans)
    k = reached = 0
    for m in _TERM.finditer(text):
        while k < len(taken) and taken[k][0] < m.end():
            reached = max(reached, taken[k][1])
            k += 1
        if m.start() >= reached:
            yield m.group().encode().translate(_LOWER).decode(), m.start(), m.end()


_LOWER = bytes(b | 32 if 65 <= b <= 90 else b for b in range(256))


def _marks(terms: DataFrame) -> np.ndarray:
    """``MARKS`` bits that mark the hashes of every ``term``."""
    bit = F.crc32(F.col("term").cast("binary")) % MARKS + 1
    marks = np.zeros(MARKS // 8, np.uint8)
    for page, bits in (terms.groupBy(F.bitmap_bucket_number(bit)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit))).collect()):
        marks[(page - 1) * len(bits):page * len(bits)] = np.frombuffer(bits, np.uint8)
    return marks


def _document_counts(docs: DataFrame, text: str, terms: DataFrame) -> DataFrame:
    """``(term, documents)``: in how many documents each of the ``terms`` occurs, besides a few other words."""
    marked = docs.sparkSession.sparkContext.broadcast(_marks(terms))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, int] = {}
        wanted = np.unpackbits(marked.value, bitorder="little").tobytes()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()).cast(pa.string()),
                                               pa.array(list(seen.values()), pa.int64())], names=["term", "n"])
        for batch in batches:
            for body in batch.column(0).to_pylist():
                for word in set(words_of(body)):
                    if wanted[zlib.crc32(word) % MARKS]:
                        seen[word] = seen.get(word, 0) + 1
            if len(seen) > 1_000_000:
                yield rows()
                seen.clear()
        yield rows()

    return (docs.select(F.col(f"`{text}`").cast("binary")).mapInArrow(count, "term string, n long")
            .groupBy("term").agg(F.sum("n").alias("documents")))


def _read(raw: bytes | None) -> tuple[str, list[tuple[str, int, int]]]:
    """A text and its entities."""
    body = (raw or b"").decode("utf-8", "replace")
    return body, find_entities(body) if _DIGIT_OR_AT.search(body) else []


def _outline(words: list[str]) -> int:
    """The least code of a text's runs of five words. Copies share it, near copies nearly always, other texts never."""
    found = find_words([" ".join(words).encode()], b" ", b"\n")
    codes = run_codes(found.codes, min(5, len(found.codes)))
    return int(codes.min().view(np.int64)) if len(words) else 0


def telling_terms(docs: DataFrame, text: str, disclosure: float, support: int, largest: int) -> DataFrame:
    """``(term, alone)``: the words that disclose an entity ``alone``, and those that may do so in a group.

    A group discloses an entity when its words together carry enough information on it. Those that carry
    less than an equal share in a group of ``largest`` words are left out. See ``find_personal_data``.
    """
    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entities, words, outlines = [], [], []
            for raw in batch.column(0).to_pylist():
                body, found = _read(raw)
                if found:
                    outside = [w for w, _, _ in _words_outside(body, found)]
                    entities.append(sorted({body[s:e] for _, s, e in found}))
                    words.append(sorted(set(outside)))
                    outlines.append(_outline(outside))
            yield pa.RecordBatch.from_arrays([pa.array(entities, pa.list_(pa.string())), pa.array(words, pa.list_(pa.string())),
                                              pa.array(outlines, pa.int64())], names=["entities", "words", "outline"])

    held = docs.select(F.col(f"`{text}`").cast("binary")).mapInArrow(hold, "entities array<string>, words array<string>, outline long")
    # Copies of a text say no more than the text itself.
    held = held.groupBy("outline", "entities").agg(F.min("words").alias("words"), F.count("*").alias("copies"))
    held = materialize(held.withColumn("row", F.monotonically_increasing_id()), "entity-documents")
    named = held.select("row", F.explode("entities").alias("entity"))
    # An entity or a word with too few documents can't reach the thresholds in any pair.
    shared = named.groupBy("entity").agg(F.count("*").alias("n")).where(F.col("n") >= support)
    named = named.join(shared, "entity", "left_semi")
    copied = (held.where("copies > 1").select(F.explode("words").alias("term"), "copies").groupBy("term")
              .agg(F.sum(F.col("copies") - 1).alias("repeats")))
    beside = materialize(held.join(named, "row", "left_semi").select("row", "words"), "shared-entities")
    words = beside.select("row", F.explode("words").alias("term"))
    total = max(docs.count(), 1)

    def hinting(holding):
        """The least share of a word's documents that hold an entity, if ``holding`` documents hold it in all."""
        return F.pow(F.lit(disclosure), 1 / largest) * F.pow(F.least(holding / total, F.lit(disclosure)), 1 - 1 / largest)

    often = words.groupBy("term").agg(F.count("*").alias("n")).where(F.col("n") >= support)
    likely = (often.join(_document_counts(docs, text, often), "term").join(copied, "term", "left")
              .withColumn("documents", F.col("documents") - F.coalesce("repeats", F.lit(0)))
              .where(F.col("n") >= F.col("documents") * hinting(F.lit(support))).select("term", "documents"))
    pairs = (words.join(likely, "term").join(named, "row").groupBy("term", "entity", "documents").agg(F.count("*").alias("both"))
             .where(F.col("both") >= support).join(shared, "entity").where(F.col("both") >= F.col("documents") * hinting(F.col("n"))))
    return materialize(pairs.groupBy("term").agg(F.max(F.col("both") >= F.col("documents") * disclosure).alias("alone")), "telling-terms")


def telling_groups(scanned: DataFrame, hints: DataFrame, disclosure: float, support: int, largest: int) -> DataFrame:
    """``(__row__, term)``: the words to remove from each document so that no group of ``hints`` in it discloses an entity.

    Groups grow word by word. One that discloses an entity needs no further word, and a word that
    doesn't narrow a group's documents adds nothing to it.
    """
    seen = materialize(scanned.select("__row__", "__copy__", F.explode(F.array_distinct(F.col("__maybe__.term"))).alias("term"))
                       .join(hints, "term", "left_semi"), "hinting-words")
    # Words of exactly the same documents tell the same, so their number and hash stand for all of them.
    alike = seen.groupBy("term").agg(F.count_distinct("__copy__").alias("n"), F.bit_xor(F.xxhash64("__row__")).alias("rows"))
    alike = materialize(alike.select("term", F.struct("n", "rows").alias("word")), "words-alike")
    placed = materialize(seen.join(alike, "term").select("__row__", "__copy__", "word").distinct(), "placed-words")
    named = scanned.select("__row__", F.explode("__names__").alias("entity"), "__copy__")
    shared = named.groupBy("entity").agg(F.count_distinct("__copy__").alias("n")).where(F.col("n") >= support)
    near = named.join(shared, "entity", "left_semi").select("__row__", "entity").join(placed, "__row__")
    # Only words that enough documents hold beside the same entity can be in a group that discloses it.
    often = near.groupBy("entity", "word").agg(F.count_distinct("__copy__").alias("both")).where(F.col("both") >= support)
    near = materialize(near.join(often, ["entity", "word"], "left_semi").select("__row__", "entity", "word"), "words-by-entity")
    last = near.withColumnRenamed("word", "last")
    groups = placed.select("__row__", "__copy__", F.array("word").alias("group"), F.col("word.n").alias("n"))
    telling = placed.select("__row__", "word").where("false")
    for _ in range(largest - 1):
        wider = (groups.withColumn("last", F.element_at("group", -1)).join(last, ["__row__", "last"])
                 .join(near, ["__row__", "entity"]).where(F.col("word") > F.col("last"))
                 .groupBy("group", "word", "entity").agg(F.count_distinct("__copy__").alias("both")).where(F.col("both") >= support)
                 .groupBy("group", "word").agg(F.max("both").alias("both")))
        # A document's own words are few, while a group may be widened by many words that the document doesn't hold.
        held = groups.join(placed.drop("__copy__"), "__row__").where(F.col("word") > F.element_at("group", -1))
        found = materialize(held.join(wider, ["group", "word"]), "word-groups")
        judged = found.groupBy("group", "word", "both").agg(F.count_distinct("__copy__").alias("documents"))
        judged = materialize(judged.withColumn("discloses", F.col("both") >= F.col("documents") * disclosure).drop("both"), "judged-groups")
        telling = telling.union(found.join(judged.where("discloses"), ["group", "word"]).select("__row__", F.col("group")[0].alias("word")))
        groups = found.join(judged.where("not discloses"), ["group", "word"]).where(F.col("documents") < F.col("n")) \
                      .select("__row__", "__copy__", F.concat("group", F.array("word")).alias("group"), F.col("documents").alias("n"))
    return telling.distinct().join(alike, "word").select("__row__", "term")


def find_personal_data(docs: DataFrame, text: str = "text", disclosure: float = 0.5, support: int = 3,
                       largest: int = 2) -> DataFrame:
    """``docs`` without its text plus ``entities`` and ``terms``, arrays of spans (``kind``, ``start``, ``end``).

    A word discloses an entity when at least ``support`` documents hold both and they are at
    least ``disclosure`` of all documents with the word. ``terms`` lists every occurrence of
    such words outside entities, in all documents. The same holds for groups of up to ``largest``
    words that don't disclose an entity by themselves; in documents with the whole group,
    ``terms`` lists its rarest word. Positions count code points, ends are
    exclusive; entities are ordered by kind, then start, terms by start. Null and empty texts
    hold nothing. Documents with the same entities and nearly the same text count as one.
    """
    bound_batches(docs.sparkSession)
    telling = telling_terms(docs, text, disclosure, support, largest)
    marked = docs.sparkSession.sparkContext.broadcast(_marks(telling))

    def scan(texts: pa.Array) -> list[pa.Array]:
        likely = np.unpackbits(marked.value, bitorder="little").tobytes()
        spans, terms, names, outlines = [], [], [], []
        for raw in texts.to_pylist():
            body, found = _read(raw)
            names.append(sorted({body[s:e] for _, s, e in found}))
            outlines.append(_outline([w for w, _, _ in _words_outside(body, found)]) if found else None)
            spans.append([{"kind": k, "start": s, "end": e} for k, s, e in found])
            maybe = {w.decode("utf-8", "replace") for w in set(words_of(raw)) if likely[zlib.crc32(w) % MARKS]}
            terms.append([{"term": w, "start": s, "end": e} for w, s, e in _words_outside(body, found) if w in maybe] if maybe else [])
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        term = pa.struct([("term", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return [pa.array(spans, pa.list_(span)), pa.array(terms, pa.list_(term)), pa.array(names, pa.list_(pa.string())),
                pa.array(outlines, pa.int64())]

    added = f"entities array<{SPAN}>, __maybe__ array<struct<term:string,start:int,end:int>>, __names__ array<string>, __outline__ long"
    row = F.monotonically_increasing_id()
    scanned = add_in_python(docs, text, added, scan, drop=text).withColumn("__row__", row)
    copy = F.when(F.col("__outline__").isNull(), F.xxhash64("__row__")).otherwise(F.xxhash64("__outline__", "__names__"))
    scanned = materialize(scanned.withColumn("__copy__", copy), "entities")
    grouped = telling_groups(scanned, telling.where("not alone"), disclosure, support, largest)
    places = scanned.select("__row__", F.explode("__maybe__").alias("x")).select("__row__", "x.*")
    terms = (places.join(telling.where("alone"), "term", "left_semi").unionByName(places.join(grouped, ["__row__", "term"], "left_semi"))
             .groupBy("__row__").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("__terms__")))
    joined = scanned.join(terms, "__row__", "left")
    listed = F.transform(F.coalesce("__terms__", F.array().cast("array<struct<start:int,end:int>>")),
                         lambda x: F.struct(F.lit(TERM).alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    return joined.withColumn("terms", listed).drop("__row__", "__copy__", "__maybe__", "__names__", "__outline__", "__terms__")


_DIGIT_OR_AT = re.compile("[0-9@]")


def sanitised(docs: DataFrame, text: str = "text", entities: str = "entities", terms: str = "terms") -> DataFrame:
    """``docs`` with every entity in ``text`` generalised to its kind, as in ``[email]``, and every term removed.

    ``docs`` holds the texts next to the spans found in them. Where spans overlap, the one
    that starts first counts.
    """
    spans = F.array_sort(F.transform(F.concat(F.col(entities), F.col(terms)), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    body = F.col(f"`{text}`")

    def cut(state, s):
        mask = F.when(s["kind"] == TERM, "").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
        before = F.substring(body, state["at"] + 1, s["start"] - state["at"])
        return F.when(s["start"] < state["at"], state).otherwise(
            F.struct(s["end"].alias("at"), F.concat(state["out"], before, mask).alias("out")))

    done = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
                       lambda state: F.concat(state["out"], F.substring(body, state["at"] + 1, F.length(body))))
    return with_columns_replaced(docs, {text: done}).select(*[F.col(f"`{c}`") for c in docs.columns])
