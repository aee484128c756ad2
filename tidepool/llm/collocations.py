"""Collocations: phrases whose words occur together far more often than by chance.

Texts are parsed into chunks that begin wherever a run of words hashes to a multiple of a
number, so copied passages are cut alike wherever they stand. A chunk reaches into the next
one by one word less than the longest phrase; a phrase belongs to the chunk that holds its
first word before that overlap, and so is counted once. Each distinct chunk is stored once with
its number of occurrences, and phrases are counted inside the distinct chunks only.

Phrases are counted length by length, first by their hashes alone. The frequent hashes form a
bitmap of fixed size; the next pass over the chunks counts the phrases in it with their text,
and the hashes of those one word longer, which can only be frequent if both shorter phrases
inside them are. A full bitmap lets more phrases through to the exact count and changes no
result.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.words import Words, find_words, in_parts, mix, run_codes
from tidepool.sources.sinks import materialize

PIECE_ENDS = b"\n.,;:!?\x0b\x0c\r"
CHUNK_WORDS = 64  # mean distance of two chunk starts
BITS = 1 << 26  # of the bitmap of frequent phrases: 8 MB for each Python worker
SHORT = np.uint64((1 << 40) - 1)  # the bits of a code that are shuffled: those of the bitmap, and enough to keep counts apart
BUFFER = 8 << 20  # bytes of chunks that are counted at a time
NO_LANGUAGE = "und"
_PLAIN = bytes.maketrans(b"\t" + PIECE_ENDS, b" " + b"\n" * len(PIECE_ENDS))


def _words(texts: list[bytes | None]) -> Words:
    return find_words(texts, b" ", b"\n")


def parse(texts: list[bytes | None], longest: int, chunk_words: int = CHUNK_WORDS) -> Iterator[tuple[int, bytes, int]]:
    """``(text number, chunk, own words)`` of every chunk; words after the ``own`` ones belong to the next chunk."""
    plain = [re.sub(b"  +", b" ", (t or b"").lower().translate(_PLAIN)) for t in texts]
    words = _words(plain)
    count = len(words.starts)
    if not count:
        return
    opens = np.ones(count, bool)
    opens[1:] = words.texts[1:] != words.texts[:-1]
    runs = run_codes(words.codes, longest - 1)
    within = words.texts[:len(runs)] == words.texts[count - len(runs):]
    opens[:len(runs)] |= within & (runs % np.uint64(chunk_words) == 0)
    first = np.flatnonzero(opens)
    after = np.append(first[1:], count)
    text_end = np.searchsorted(words.texts, words.texts[first], "right")
    last = np.minimum(after + longest - 1, text_end) - 1
    for text, start, end, own in zip(words.texts[first].tolist(), words.starts[first].tolist(), words.ends[last].tolist(),
                                     (after - first).tolist()):
        yield text, words.body[start:end], own


def chunk_dictionary(docs: DataFrame, text: str, lang: str, longest: int, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """The distinct chunks of all texts: ``(lang, chunk, own, times)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in in_parts(texts):
                found = list(parse(texts[part.start:part.stop], longest, chunk_words))
                rows, chunks, own = zip(*found) if found else ((), (), ())
                langs = batch.column(0).slice(part.start).take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([langs, pa.array(chunks, pa.binary()), pa.array(own, pa.int64())],
                                                 names=["lang", "chunk", "own"])

    rows = docs.select(F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                       F.col(f"`{text}`").cast("binary").alias("text"))
    chunks = rows.mapInArrow(run, "lang string, chunk binary, own long")
    return chunks.groupBy("lang", "chunk", "own").agg(F.count("*").alias("times"))


def _marked(bitmap: np.ndarray, codes: np.ndarray) -> np.ndarray:
    bits = codes % np.uint64(len(bitmap) * 8)
    return (bitmap[(bits >> np.uint64(3)).astype(np.int64)] >> (bits & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def count_phrases(langs: list[str], chunks: list[bytes], own: np.ndarray, times: np.ndarray, size: int,
                  frequent: np.ndarray | None, longest: int) -> list[tuple[list | None, list | None, np.ndarray, np.ndarray | None]]:
    """Counts over some distinct chunks, as ``(languages, phrases, occurrences, codes)``.

    First the phrases of ``size`` words whose codes are in the bitmap ``frequent``; then, by short codes instead of text, all
    phrases that are one word longer and hold no others, up to ``longest``. With a ``size`` of 0 these are all words.
    """
    words = _words(chunks)
    seed = np.array([zlib.crc32(x.encode()) for x in langs], np.uint64)[words.texts]
    place = np.arange(len(words.texts)) - np.searchsorted(words.texts, words.texts)
    owned = place < own[words.texts]

    def grouped(length: int, wanted: np.ndarray | None, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keep = (words.pieces[:len(codes)] == words.pieces[length - 1:]) & owned[:len(codes)]
        at = np.flatnonzero(keep if wanted is None else keep & wanted)
        at = at[np.argsort(codes[at])]
        if not len(at):
            return at, at, at
        first = np.flatnonzero(np.append(True, codes[at[1:]] != codes[at[:-1]]))
        return at[first], np.add.reduceat(times[words.texts[at]], first), codes[at[first]].view(np.int64)

    def codes_of(length: int) -> np.ndarray:
        runs = run_codes(words.codes, length)
        return mix(runs ^ seed[:len(runs)])

    found, longer = [], None
    if size and len(words.starts) >= size:
        codes = codes_of(size)
        known = _marked(frequent, codes)
        longer = known[:-1] & known[1:]
        at, counts, _ = grouped(size, known, codes)
        phrases = [words.body[s:e] for s, e in zip(words.starts[at].tolist(), words.ends[at + size - 1].tolist())]
        found.append(([langs[k] for k in words.texts[at].tolist()], phrases, counts, None))
    if longest > size and len(words.starts) > size:
        _, counts, kept = grouped(size + 1, longer, codes_of(size + 1) & SHORT)
        found.append((None, None, counts, kept))
    return found


def _counted(chunks: DataFrame, size: int, frequent, least: int, longest: int) -> DataFrame:
    """``(lang, phrase, code, f)``, as of ``count_phrases``, of what occurs ``least`` times or more in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held)
            for langs, phrases, counts, codes in count_phrases(
                    table.column("lang").to_pylist(), table.column("chunk").to_pylist(), table.column("own").to_numpy(),
                    table.column("times").to_numpy(), size, frequent.value if frequent else None, longest):
                keys = [pa.nulls(len(counts), to) if x is None else pa.array(x, kind).cast(to)
                        for x, kind, to in ((langs, pa.string(), pa.string()), (phrases, pa.binary(), pa.string()), (codes, pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays([*keys, pa.array(counts, pa.int64())],
                                                 names=["lang", "phrase", "code", "f"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) >= BUFFER:
                yield from counted()
                held.clear()
        if held:
            yield from counted()

    found = chunks.mapInArrow(run, "lang string, phrase string, code long, f long")
    return found.groupBy("lang", "phrase", "code").agg(F.sum("f").alias("f")).where(F.col("f") >= least)


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """A bitmap of ``BITS`` bits with the codes of ``phrases``; at most 8 MB reach the driver."""
    bit = F.expr(f"pmod(code, {BITS}) + 1")
    pages = (phrases.groupBy(F.bitmap_bucket_number(bit).alias("page"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect())
    bitmap = np.zeros(BITS // 8, np.uint8)
    for page, bits in pages:
        bitmap[(page - 1) * len(bits):page * len(bits)] = np.frombuffer(bits, np.uint8)
    return bitmap


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 5, least: int = 100,
                     chunk_words: int = CHUNK_WORDS) -> tuple[DataFrame, DataFrame]:
    """``(lang, phrase, size, f)`` of all phrases that occur ``least`` times or more, and ``(lang, n)``, all words."""
    chunks = materialize(chunk_dictionary(docs, text, lang, longest, chunk_words), "chunks")
    totals = materialize(chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("n")), "word-totals")
    phrases, frequent = None, None
    for size in range(longest + 1):
        found = materialize(_counted(chunks, size, frequent, least, longest), "phrases")
        named = found.where("phrase is not null").select("lang", "phrase", F.lit(size).alias("size"), "f")
        phrases = phrases.unionByName(named) if phrases else named
        if size < longest:
            frequent = docs.sparkSession.sparkContext.broadcast(_bitmap(found.where("phrase is null")))
    return phrases, totals


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 5, least: int = 100,
                 covered_percent: int = 100, top: int = 2000, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """The ``top`` phrases of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    A phrase has 2 to ``longest`` words of one piece (texts break at ``.,;:!?`` and line ends) and occurs ``a`` >=
    ``least`` times. Cut in two parts that occur ``l`` and ``r`` times among ``n`` words, it scores
    floor(1000 * a * n / (l * r)); its weakest cut counts. A phrase inside a longer one that has ``covered_percent``
    of its occurrences gives way to that. Null texts are empty, a null language is ``und``; repeated rows count again.
    """
    phrases, totals = frequent_phrases(docs, text, lang, longest, least, chunk_words)
    candidates = phrases.where("size > 1")
    inner = F.explode(F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)")))
    longer = (candidates.where("size > 2").select("lang", inner.alias("phrase"), "f")
              .groupBy("lang", "phrase").agg(F.max("f").alias("longer")))
    alone = (candidates.join(longer, ["lang", "phrase"], "left")
             .where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("f"))))
    cuts = (alone.select("lang", "phrase", "size", F.col("f").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
            .withColumns({"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - size)")}))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    score = F.expr("(1000 * cast(a as decimal(16, 0))) * cast(n as decimal(18, 0)) "
                   "div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    weakest = (cuts.join(totals, "lang").groupBy("lang", "phrase", "a", "n")
               .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    ranked = weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn(
        "rank", F.expr("row_number() over (partition by lang order by score desc, a desc, phrase)").cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
