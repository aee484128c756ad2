"""Language identification with error-correcting output codes.

Every language gets a binary codeword. For every bit of the code a linear classifier over
hashed letter trigrams tells the languages whose bit is 1 from those whose bit is 0. A text
gets the language whose codeword costs the least logistic loss over all bits, each bit
weighted by how well its two sides can be told apart; a runner-up that costs about as
little marks the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.frames import add_in_python, bound_batches

BUCKET_BITS = 15
SLICE = 1 << 18  # characters handled at once, which bounds a worker's memory
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Languages, their codewords (-1/+1), trigram weights per bit and the bits' weights."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bit_weights: np.ndarray


def _letters() -> np.ndarray:
    """Code point -> its lower-case letter, or 0 for everything that is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for cp in range(0x34000):
        c = chr(cp)
        if c.isalpha():
            table[cp] = ord(c.lower()[0])
    return table


def _trigrams(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose middle character is a letter, and the trigram bucket of each."""
    at = np.flatnonzero(codes[1:-1])
    h = codes[at] * np.uint32(0x9E3779B1) + codes[at + 1] * np.uint32(0x85EBCA77) + codes[at + 2] * np.uint32(0xC2B2AE3D)
    h ^= h >> np.uint32(15)
    h *= np.uint32(0x2C1B3C6D)
    return at, h >> np.uint32(32 - BUCKET_BITS)


def _slices(texts: list[bytes | None], table: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(rows, buckets)``: the row number and bucket of every trigram, a slice at a time."""
    parts, rows, size = [], [], 0

    def flush():
        line = np.concatenate(parts)
        owner = np.repeat(np.array(rows), [len(p) for p in parts])
        at, buckets = _trigrams(line)
        return owner[at + 1], buckets

    for row, raw in enumerate(texts):
        if not raw:
            continue
        letters = table[np.frombuffer(raw.decode("utf-8", "replace").encode("utf-32-le"), np.uint32)]
        padded = np.concatenate([[0], letters, [0]]).astype(np.uint32)
        for start in range(0, len(padded) - 2, SLICE):
            piece = padded[start:start + SLICE + 2]  # two characters overlap, so no trigram is lost
            parts.append(piece)
            rows.append(row)
            size += len(piece)
            if size >= SLICE:
                yield flush()
                parts, rows, size = [], [], 0
    if parts:
        yield flush()


def _codewords(n: int) -> np.ndarray:
    """``n`` rows of a Hadamard matrix as -1/+1: any two differ in half of all bits."""
    width = 8
    while width <= n:
        width *= 2
    cells = [[1 - 2 * ((row & col).bit_count() & 1) for col in range(1, width)] for row in range(1, n + 1)]
    codes = np.array(cells, np.int8).reshape(n, width - 1)
    return codes[:, np.abs(codes.sum(axis=0)) < n] if n > 1 else codes


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit the bit classifiers on all rows of ``labelled``.

    Tasks count trigrams per language and Spark adds the counts up; the driver receives at
    most 2^15 counts a language. Rows without text or language teach nothing; without any
    labelled text the model knows no language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        table = _letters()
        for batch in batches:
            langs = batch.column(1).to_pylist()
            names = sorted(set(langs))
            for name in names:
                total.setdefault(name, np.zeros(1 << BUCKET_BITS, np.int64))
            ids = np.array([names.index(x) for x in langs])
            for rows, buckets in _slices(batch.column(0).to_pylist(), table):
                seen = np.bincount(ids[rows] * (1 << BUCKET_BITS) + buckets, minlength=len(names) << BUCKET_BITS)
                for k, name in enumerate(names):
                    total[name] += seen[k << BUCKET_BITS:(k + 1) << BUCKET_BITS]
        for name, counts in total.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at.astype(np.int32)),
                                              pa.array(counts[at])], names=["lang", "bucket", "n"])

    bound_batches(labelled.sparkSession)
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()) \
                   .select(F.col(text).cast("binary"), F.col(lang).cast("string"))
    counts = (rows.mapInArrow(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    share = np.full((len(languages), 1 << BUCKET_BITS), 0.5)
    for k, name in enumerate(languages):
        own = counts[counts["lang"] == name]
        share[k, own["bucket"].to_numpy()] += own["n"].to_numpy()
    share /= share.sum(axis=1, keepdims=True)
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros(0))
    codes = _codewords(len(languages))
    weights, useful = [], []
    for bit in codes.T:
        if (bit == bit[0]).all():
            continue
        one, zero = share[bit > 0].mean(axis=0), share[bit < 0].mean(axis=0)
        odds = np.log(one) - np.log(zero)
        weights.append(odds)
        useful.append(((one - zero) * odds).sum())
    if not weights:
        return LanguageModel(languages, codes[:, :0], np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros(0))
    return LanguageModel(languages, codes, np.array(weights, np.float32).T.copy(),
                         np.array(useful) / np.mean(useful))


def decode(model: LanguageModel, margins: np.ndarray) -> np.ndarray:
    """Probability-like scores per row and language from the bits' summed log odds."""
    cost = np.zeros((len(margins), len(model.languages)))
    for bit in range(margins.shape[1]):
        cost += model.bit_weights[bit] * np.logaddexp(0, -margins[:, bit:bit + 1] * model.codes[:, bit])
    score = np.exp(cost.min(axis=1, keepdims=True) - cost)
    return score / score.sum(axis=1, keepdims=True)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", ambiguity: float = 0.5) -> DataFrame:
    """``docs`` plus ``lang_pred``, ``score`` and ``ambiguous``.

    ``score`` is the best language's share of the decoded scores, 0 to 1. A text is
    ``ambiguous`` when the runner-up scores at least ``ambiguity`` times the best. A null
    text, a text without letters, and any text under a model without languages gets ``und``
    with score 0. Rows are judged one by one, so repeated rows get equal results.
    """

    tables: list[np.ndarray] = []  # filled once a task

    def predict(texts: pa.Array) -> list[pa.Array]:
        if not tables:
            tables.append(_letters())
        sums = np.zeros((len(texts), model.weights.shape[1]))
        found = np.zeros(len(texts), np.int64)
        for rows, buckets in _slices(texts.to_pylist(), tables[0]):
            if not len(rows):
                continue
            starts = np.flatnonzero(np.diff(rows, prepend=-1))
            np.add.at(found, rows[starts], np.diff(starts, append=len(rows)))
            if sums.shape[1]:
                np.add.at(sums, rows[starts], np.add.reduceat(model.weights[buckets], starts, axis=0))
        if not model.languages:
            found[:] = 0
            scores = np.ones((len(texts), 1))
        else:
            # Neighbouring trigrams overlap, so their evidence counts by the root of its amount.
            scores = decode(model, sums / np.sqrt(np.maximum(found, 1))[:, None])
        ranked = np.sort(scores, axis=1)
        best = scores.argmax(axis=1)
        known = found > 0
        second = ranked[:, -2] if scores.shape[1] > 1 else np.zeros(len(texts))
        return [pa.array([model.languages[b] if k else UNDETERMINED for b, k in zip(best, known)], pa.string()),
                pa.array(np.where(known, ranked[:, -1], 0.0)),
                pa.array(known & (second >= ambiguity * ranked[:, -1]))]

    return add_in_python(docs, text, "lang_pred string, score double, ambiguous boolean", predict)
