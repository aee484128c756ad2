"""Document fingerprints that don't depend on the order of paragraphs and can be edited.

Each paragraph (a line with words) is hashed into a vector of 32-bit numbers; a document's
fingerprint is the sum of its paragraphs' vectors modulo 2^32. Moving paragraphs leaves it as it
is, and adding or removing one adds or subtracts its vector, without the rest of the document.

The first numbers are drawn from a digest of the whole paragraph: documents with the same
paragraphs agree in them, and others don't. The remaining ones count the paragraph's runs of
words, each with a random sign in a random place, so that the distance of two fingerprints
estimates how many runs differ.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidepool.llm.words import find_words, in_parts, run_codes

EXACT = 32  # numbers that tell different paragraphs apart
SIMILAR = 128  # numbers that estimate likeness; its standard error is about 1 / (2 * sqrt(SIMILAR))
RUN = 5  # words
_BLANKS = b" \t\x0b\x0c"
_BREAKS = b"\n\r"


def vectors(texts: list[bytes | None]) -> np.ndarray:
    """One fingerprint a row; a text without words has zeros only."""
    return np.concatenate([np.zeros((0, EXACT + SIMILAR), np.uint32), *(_vectors(texts[p.start:p.stop]) for p in in_parts(texts))])


def _vectors(texts: list[bytes | None]) -> np.ndarray:
    sums = np.zeros((len(texts), EXACT + SIMILAR), np.uint32)
    words = find_words(texts, _BLANKS, _BREAKS)
    count = len(words.starts)
    if not count:
        return sums
    first = np.flatnonzero(np.append(True, words.pieces[1:] != words.pieces[:-1]))
    last = np.append(first[1:], count) - 1
    digests = b"".join(hashlib.shake_128(words.body[s:e]).digest(4 * EXACT)
                       for s, e in zip(words.starts[first].tolist(), words.ends[last].tolist()))
    owner = words.texts[first]
    opens = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    sums[owner[opens], :EXACT] = np.add.reduceat(np.frombuffer(digests, "<u4").reshape(-1, EXACT), opens, axis=0, dtype=np.uint32)

    codes, texts_of = [], []
    sizes = last - first + 1
    runs = run_codes(words.codes, RUN)
    whole = np.flatnonzero(words.pieces[:len(runs)] == words.pieces[count - len(runs):])
    codes.append(runs[whole]), texts_of.append(words.texts[whole])
    for size in range(1, RUN):  # a shorter paragraph is one run
        short = first[sizes == size]
        codes.append(run_codes(words.codes, size)[short]), texts_of.append(words.texts[short])
    code, text = np.concatenate(codes), np.concatenate(texts_of)
    place = text * SIMILAR + (code % np.uint64(SIMILAR)).astype(np.int64)
    signs = 1.0 - 2.0 * (code >> np.uint64(63)).astype(np.float64)
    counted = np.bincount(place, signs, minlength=len(texts) * SIMILAR).astype(np.int64)
    sums[:, EXACT:] = counted.reshape(-1, SIMILAR).astype(np.uint32)
    return sums


def _rows(prints: pa.Array) -> np.ndarray:
    zero = bytes(4 * (EXACT + SIMILAR))
    return np.frombuffer(b"".join(p or zero for p in prints.to_pylist()), "<u4").reshape(-1, EXACT + SIMILAR)


def _binary(sums: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in sums.astype("<u4")], pa.binary())


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text, as binary. Null, empty and blank texts have that of a document without paragraphs.

    Paragraphs are lines; blanks around them don't count, case and punctuation do.
    """
    def make(texts: pa.Array) -> pa.Array:
        return _binary(vectors(texts.to_pylist()))

    return F.arrow_udf(make, "binary")(text.cast("binary"))


def edited(prints: Column, removed: Column, inserted: Column) -> Column:
    """The fingerprint after the paragraphs ``removed`` left the document and ``inserted`` joined it (null: none)."""
    def make(old: pa.Array, out: pa.Array, new: pa.Array) -> pa.Array:
        return _binary(_rows(old) - vectors(out.to_pylist()) + vectors(new.to_pylist()))

    return F.arrow_udf(make, "binary")(prints, removed.cast("binary"), inserted.cast("binary"))


def likeness_of(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The estimated share of word runs that two rows of fingerprints have in common, from 0 to 1; equal ones have 1."""
    def squares(a: np.ndarray) -> np.ndarray:
        return (a[:, EXACT:].view(np.int32).astype(np.float64) ** 2).sum(axis=1)

    both, apart = squares(left) + squares(right), squares(left - right)
    share = np.clip((both - apart) / np.maximum(both + apart, 1), 0, 1)
    return np.where((left == right).all(axis=1), 1.0, share)


def likeness(left: Column, right: Column) -> Column:
    """``likeness_of`` two fingerprint columns; a null is a document without paragraphs."""
    def make(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(likeness_of(_rows(a), _rows(b)), pa.float64())

    return F.arrow_udf(make, "double")(left, right)


def before_and_after(text: Column, removed: Column, inserted: Column, other: Column) -> Column:
    """All of the above for an edited text, in one pass through Python: a struct of its fingerprint ``before``, the one
    ``after`` the edit, and how alike the text was to its edited form (``near_after``) and to ``other`` (``near_other``)."""
    def make(old: pa.Array, out: pa.Array, new: pa.Array, others: pa.Array) -> pa.Array:
        before = vectors(old.to_pylist())
        after = before - vectors(out.to_pylist()) + vectors(new.to_pylist())
        near = [pa.array(likeness_of(before, x), pa.float64()) for x in (after, vectors(others.to_pylist()))]
        return pa.StructArray.from_arrays([_binary(before), _binary(after), *near], names=["before", "after", "near_after", "near_other"])

    kind = "before binary, after binary, near_after double, near_other double"
    return F.arrow_udf(make, kind)(*[c.cast("binary") for c in (text, removed, inserted, other)])
