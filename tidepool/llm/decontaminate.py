"""Removal of benchmark passages from training texts with a generalised suffix automaton.

The automaton accepts every run of words of every benchmark item. A document's words stream
through it once while the length of the longest match ending at each word is tracked; where
it reaches the window length, the window's words are hits.
"""

from __future__ import annotations

import hashlib
import re
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.frames import add_in_python
from tidepool.sources.sinks import materialize

# A word is a run of digits, ASCII letters and characters beyond ASCII; letters count in lower case.
_WORD_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(_WORD_BYTES).split() if text else []


class ItemAutomaton:
    """Suffix automaton of many word sequences that knows which items hold each window."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        ends: list[set] = [set()]
        for name, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
                while len(ends) < len(self.length):
                    ends.append(set())
                ends[last].add(name)
        by_length = sorted(range(1, len(self.length)), key=self.length.__getitem__)
        for v in reversed(by_length):  # what a state matches also ends where its suffixes end
            if self.length[self.link[v]] >= window:
                ends[self.link[v]] |= ends[v]
        #: State -> the state of its last ``window`` words; only for states that can match as many.
        self.full: dict[int, int] = {}
        for v in by_length:
            if self.length[v] >= window:
                self.full[v] = self.full.get(self.link[v], v)
        self.items = {v: ends[v] for v in set(self.full.values())}
        #: State -> whole items shorter than a window that end there, with their number of words.
        self.short: dict[int, list[tuple[int, str | None]]] = {}
        for name, words in items:
            if 0 < len(words) < window:
                at = 0
                for word in words:
                    at = self.next[at][word]
                self.short.setdefault(at, []).append((len(words), name))
        if self.short:
            for v in by_length:
                if inherited := self.short.get(self.link[v]):
                    self.short[v] = self.short.get(v, []) + inherited

    def _state(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.length) - 1

    def _split(self, p: int, word: bytes, q: int) -> int:
        """A copy of ``q`` for the matches that are as short as one step from ``p``."""
        copy = self._state(self.length[p] + 1, self.link[q], dict(self.next[q]))
        self.link[q] = copy
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = copy
            p = self.link[p]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:  # an earlier item already has this run of words
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, 0, {})
        p = last
        while p >= 0 and word not in self.next[p]:
            self.next[p][word] = new
            p = self.link[p]
        if p >= 0:
            q = self.next[p][word]
            self.link[new] = q if self.length[q] == self.length[p] + 1 else self._split(p, word, q)
        return new


def mark_matches(automaton: ItemAutomaton, words: list[bytes], hit: bytearray, names: set) -> None:
    """Set ``hit`` to 1 at every word inside a matched window; add the matched items to ``names``."""
    following, link, length = automaton.next, automaton.link, automaton.length
    full, short, window = automaton.full, automaton.short, automaton.window
    state = matched = 0
    for at, word in enumerate(words):
        step = following[state].get(word)
        if step is None:
            state = link[state]
            while state >= 0 and (step := following[state].get(word)) is None:
                state = link[state]
            if state < 0:
                state = matched = 0
                continue
            matched = length[state]
        state = step
        matched += 1
        if matched >= window:
            start = at + 1 - window
            hit[start:at + 1] = b"\1" * window
            # The window may be a proper suffix of what the state stands for.
            names.update(automaton.items[full[state]])
        if short and state in short:
            for size, name in short[state]:
                if size <= matched:
                    hit[at + 1 - size:at + 1] = b"\1" * size
                    names.add(name)


def without_hits(text: bytes, hit: bytearray) -> bytes:
    """``text`` without its hit words and what stands between neighbouring ones."""
    kept, at, previous = [], 0, False
    for found, (word, marked) in enumerate(zip(_WORD.finditer(text), hit)):
        if marked and not previous:
            kept.append(text[at:word.start()])
        if marked:
            at = word.end()
        previous = bool(marked)
    kept.append(text[at:])
    return b"".join(kept)


def decontaminate(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = 10, max_item_words: int = 500_000) -> DataFrame:
    """``docs`` plus ``n_words``, ``n_hit``, ``n_items``, ``item_ids``, ``items_sha256``, ``contaminated``
    and ``clean_text``.

    A word is hit when it lies in any occurrence of ``window`` consecutive words of an item;
    an item with fewer words matches as a whole. ``clean_text`` lacks the hit spans.
    ``item_ids`` lists the items found, sorted as text. Null and empty texts have no words
    and null stays null; items without text or words match nothing; repeated items count
    once; an item without id marks words but isn't listed.

    An automaton holds at most ``max_item_words`` words, or one item if that is longer.
    More items are split over several automata, and the documents pass through one after
    the other, so neither the driver nor a task holds more than one.
    """
    spark, current = docs.sparkSession, docs
    sized = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("body")).where("body is not null")
    total = sized.agg(F.sum(F.size(F.split("body", "[^0-9A-Za-z\\x{80}-\\x{10FFFF}]+")))).first()[0] or 0
    parts = max(1, -(-2 * total // max_item_words)) if total > max_item_words else 1
    for part in range(parts):
        own = sized.where(F.pmod(F.xxhash64("id", "body"), F.lit(parts)) == part).distinct()
        rows = [(r[0], words_of(r[1].encode())) for r in own.sort("id", "body").toLocalIterator()]
        shared = spark.sparkContext.broadcast(vars(ItemAutomaton(rows, window)))
        current = _scan(current, shared, text, first=part == 0, last=part == parts - 1)
        if part < parts - 1:
            current = materialize(current, "item-matches")
    own_names = {"n_words", "n_hit", "n_items", "item_ids", "items_sha256", "contaminated", "clean_text"}
    return current.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in own_names],
                          "n_words", "n_hit", "n_items", "item_ids", "items_sha256", "contaminated", "clean_text")


def _scan(docs: DataFrame, shared, text: str, first: bool, last: bool) -> DataFrame:
    """One automaton's pass over all texts; ``__hit__`` and ``__items__`` carry the finds to the next."""
    def match(texts: pa.Array, hits: pa.Array | None = None, items: pa.Array | None = None) -> list[pa.Array]:
        automaton = SimpleNamespace(**shared.value)
        marks, named = [], []
        for row, raw in enumerate(texts.to_pylist()):
            words = words_of(raw)
            hit = bytearray(len(words)) if hits is None else bytearray(hits[row].as_py())
            names = set() if items is None else set(items[row].as_py())
            mark_matches(automaton, words, hit, names)
            marks.append(hit)
            named.append(names)
        if not last:
            return [pa.array([bytes(h) for h in marks], pa.binary()),
                    pa.array([list(n) for n in named], pa.list_(pa.string()))]
        ids = [sorted(n for n in names if n is not None) for names in named]
        clean = [without_hits(t, h).decode("utf-8", "replace") if t and any(h) else t and t.decode("utf-8", "replace")
                 for t, h in zip(texts.to_pylist(), marks)]
        n_hit = [sum(h) for h in marks]
        return [pa.array([len(h) for h in marks], pa.int64()), pa.array(n_hit, pa.int64()),
                pa.array([len(n) for n in named], pa.int64()), pa.array(ids, pa.list_(pa.string())),
                pa.array([hashlib.sha256(",".join(i).encode()).hexdigest() for i in ids], pa.string()),
                pa.array([n > 0 for n in n_hit], pa.bool_()),
                pa.array([c if c != b"" else "" for c in clean], pa.string())]

    added = "n_words long, n_hit long, n_items long, item_ids array<string>, items_sha256 string, " \
            "contaminated boolean, clean_text string" if last else "__hit__ binary, __items__ array<string>"
    return add_in_python(docs, [text] if first else [text, "__hit__", "__items__"], added, match)
