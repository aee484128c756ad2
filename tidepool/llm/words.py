"""Words of many texts at once, as positions and 64-bit codes in numpy arrays."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_LONG = 256  # bytes; longer words are hashed one by one
PART = 1 << 20  # bytes of text that are split at a time; the arrays over them take about twenty times as much
_KEEP = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


class Words(NamedTuple):
    """``body`` holds all texts; word ``i`` is ``body[starts[i]:ends[i]]``. ``pieces`` and ``texts`` number the
    piece and the text it lies in, ``codes`` are equal for equal words on every machine."""

    body: bytes
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    pieces: np.ndarray
    texts: np.ndarray


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly (the finaliser of MurmurHash3)."""
    codes = (codes ^ (codes >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    codes = (codes ^ (codes >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return codes ^ (codes >> np.uint64(33))


def run_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """The code of every run of ``size`` consecutive words."""
    count = max(0, len(codes) - size + 1)
    runs = np.full(count, size, np.uint64)
    for k in range(size):
        runs = mix(runs * np.uint64(31) + codes[k:k + count])
    return runs


def _codes(body: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    padded = body + bytes(8)
    eight = np.ndarray(len(body) + 1, "<u8", padded, strides=(1,))
    sizes = ends - starts
    codes = sizes.astype(np.uint64)
    left = np.flatnonzero(sizes <= _LONG)
    at = 0
    while len(left):
        part = eight[starts[left] + at] & _KEEP[np.minimum(sizes[left] - at, 8)]
        codes[left] = mix(codes[left] * np.uint64(31) + part)
        at += 8
        left = left[sizes[left] > at]
    for k in np.flatnonzero(sizes > _LONG):
        codes[k] = int.from_bytes(hashlib.blake2b(body[starts[k]:ends[k]], digest_size=8).digest(), "little")
    return codes


def find_words(texts: Sequence[bytes | None], blanks: bytes, breaks: bytes) -> Words:
    """The words of ``texts``: runs of bytes other than ``blanks`` and ``breaks``. The latter also end a piece, as does
    the end of a text."""
    texts = [t or b"" for t in texts]
    body = breaks[:1].join(texts)
    kinds = bytearray(256)
    for byte in blanks:
        kinds[byte] = 1
    for byte in breaks:
        kinds[byte] = 2
    kind = np.frombuffer(body.translate(bytes(kinds)), np.uint8)
    inside = np.zeros(len(kind) + 2, np.int8)
    inside[1:-1] = kind == 0
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    begins = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    return Words(body, starts, ends, _codes(body, starts, ends), np.searchsorted(np.flatnonzero(kind == 2), starts),
                 np.searchsorted(begins, starts, "right") - 1)


def in_parts(texts: Sequence[bytes | None], part: int = PART) -> Iterator[range]:
    """Numbers of consecutive texts that hold about ``part`` bytes together; a longer text is on its own."""
    start = held = 0
    for k, text in enumerate(texts):
        size = len(text or b"")
        if held and held + size > part:
            yield range(start, k)
            start, held = k, 0
        held += size
    if start < len(texts):
        yield range(start, len(texts))
