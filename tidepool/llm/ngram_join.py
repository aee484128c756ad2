"""Near-duplicate groups by an exact Jaccard join on word n-grams.

Documents become sets of hashed n-grams ("shingles"), each set with a 64-bit fingerprint of
its own. Equal sets collapse first.
The others meet in tiles: sets that share a minhash key, of which each has enough that two
sets at the threshold miss each other with odds of one in a billion. In a tile only sets of
neighbouring sizes can reach the threshold; for those, hashed bitmap signatures bound the
overlap from above, and what passes is decided by intersecting the sorted shingle arrays.

A tile isn't expanded into all its pairs. Every set is first compared with one hub of its
tile, then with a second one. Tiles that still hold several groups are compared in blocks of
bitmaps, and only pairs of different groups that may reach the threshold become rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.frames import add_in_python
from tidepool.operators.graph import smallest_reachable
from tidepool.sources.sinks import materialize

ROWS = 5  # minhashes of a key
MISS = 1e-9  # odds that two sets at the threshold share no key
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _ODD[1]
    h = (h ^ (h >> np.uint64(29))) * _ODD[2]
    return h ^ (h >> np.uint64(32))


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's runs of ``size`` lower-cased words.

    A text with fewer words is one run; without words the set is empty. Python's string
    hash is used as Spark fixes its seed for all workers of an application.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        runs = _mix(runs * _ODD[0] + codes[k:len(codes) - size + 1 + k])
    return np.unique(runs)


def bitmap(values: np.ndarray) -> bytes:
    """Parity bitmap of two to four bits a shingle: each shingle flips the bit its hash names."""
    bits = 1 << max(6, int(2 * len(values) - 1).bit_length())
    flips = np.bincount((values & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8), bitorder="little").tobytes()


def _fold(bits: np.ndarray, width: int) -> np.ndarray:
    """Bitmaps (rows of bytes) shortened to ``width`` bytes; halves fold as hashes are taken modulo the length."""
    while bits.shape[-1] > width:
        half = bits.shape[-1] // 2
        bits = bits[..., :half] ^ bits[..., half:]
    return bits


def overlap_bound(size_a, size_b, bits_a: np.ndarray, bits_b: np.ndarray):
    """No two sets with these sizes and bitmaps share more elements than this; ``b`` may be many sets."""
    width = min(bits_a.shape[-1], bits_b.shape[-1])
    differing = np.bitwise_count(_fold(bits_a, width) ^ _fold(bits_b, width)).sum(axis=-1, dtype=np.int64)
    return (size_a + size_b - differing) // 2


def is_linked(shared, size_a, size_b, percent: int):
    return 100 * shared >= percent * (size_a + size_b - shared)


def _keys(values: np.ndarray, multipliers: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The tile keys of a set: hashes of ``ROWS`` minhashes each."""
    high = (values >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(multipliers), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(high), 1024):
        np.minimum(least, (high[start:start + 1024] * multipliers[:, None] + offsets[:, None]).min(axis=1), out=least)
    rows = least.reshape(-1, ROWS).astype(np.uint64)
    key = np.arange(len(rows), dtype=np.uint64)
    for k in range(ROWS):
        key = _mix(key * _ODD[0] + rows[:, k])
    return key.view(np.int64)


def add_sets(docs: DataFrame, text: str, size: int, percent: int) -> DataFrame:
    """``docs`` without its text plus ``n_shingles``, the set's fingerprint ``set_id``, its tile ``keys`` and bitmap ``bits``
    (null for an empty set)."""
    count = math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** ROWS)) if percent < 100 else 1
    random = np.random.default_rng(7)
    multipliers = random.integers(1, 1 << 32, count * ROWS, np.uint32) | np.uint32(1)
    offsets = random.integers(0, 1 << 32, count * ROWS, np.uint32)

    def describe(texts: pa.Array) -> list[pa.Array]:
        sizes, ids, keys, bits = [], [], [], []
        for raw in (t.as_py() for t in texts):
            values = shingles(raw, size)
            sizes.append(len(values))
            if not len(values):
                ids.append(None), keys.append(None), bits.append(None)
                continue
            ids.append(int(_mix(values * _ODD[3]).sum().view(np.int64)))
            keys.append(_keys(values, multipliers, offsets))
            bits.append(bitmap(values))
        return [pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(keys, pa.list_(pa.int64())),
                pa.array(bits, pa.binary())]

    return add_in_python(docs, text, "n_shingles long, set_id long, keys array<long>, bits binary", describe, drop=text)


def _could_link(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that sizes and bitmaps don't rule out."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), F.col("n_shingles").alias(f"n_{side}"),
                                       F.col("bits").alias(f"bits_{side}")), side)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("n_a", "n_b", "bits_a", "bits_b")))
            passed = pa.array([bool(is_linked(overlap_bound(a, b, np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)),
                                              a, b, percent)) for a, b, x, y in rows], pa.bool_())
            yield batch.select(["a", "b"]).filter(passed)

    near = (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    return pairs.where(near).select("a", "b", "n_a", "n_b", "bits_a", "bits_b").mapInArrow(keep, "a long, b long")


def _linked(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose sorted shingle arrays overlap enough."""
    for side in "ab":
        pairs = pairs.join(texts.select(F.col("set_id").alias(side), F.col("text").alias(f"text_{side}")), side)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, right = None, None
        for batch in batches:
            passed = []
            for hub, text_b, text_a in zip(*(batch.column(c).to_pylist() for c in ("b", "text_b", "text_a"))):
                if hub != last:  # rows of one hub follow each other
                    last, right = hub, shingles(text_b, size)
                left = shingles(text_a, size)
                shared = len(np.intersect1d(left, right, assume_unique=True))
                passed.append(is_linked(shared, len(left), len(right), percent))
            yield batch.select(["a", "b"]).filter(pa.array(passed, pa.bool_()))

    rows = pairs.select("a", "b", F.col("text_a").cast("binary"), F.col("text_b").cast("binary"))
    return rows.mapInArrow(keep, "a long, b long")


def _row_keys(key: str, text: str) -> dict[str, Column]:
    """Two hashes that together name a row by its key and text."""
    return {"row_1": F.xxhash64(F.col(f"`{key}`"), F.col(f"`{text}`")),
            "row_2": F.xxhash64(F.lit(1), F.col(f"`{text}`"), F.col(f"`{key}`"))}


def _open_tiles(tiles: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of tiles that hold several groups, with each member's ``root`` and the tile's size ``n``."""
    placed = tiles.join(groups, tiles["set_id"] == groups["node"], "left") \
                  .withColumn("root", F.coalesce("root", "set_id")).drop("node")
    several = placed.groupBy("tile").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n")) \
                    .where("low != high").select("tile", "n")
    return materialize(placed.join(several, "tile"), "open-tiles")


def _second_hub_pairs(placed: DataFrame) -> DataFrame:
    hubs = placed.where("set_id = second").select("tile", F.col("root").alias("hub_root"))
    return placed.join(hubs, "tile").where("root != hub_root").select(F.col("set_id").alias("a"), F.col("second").alias("b"))


def _near_in_blocks(left: list[dict], right: list[dict], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of sets from two blocks that are in different groups and that bitmaps don't rule out."""
    def by_width(block: list[dict]) -> dict[int, tuple]:
        widths: dict[int, list] = {}
        for s in block:
            widths.setdefault(len(s["bits"]), []).append(s)
        return {w: (np.array([s["set_id"] for s in own]), np.array([s["root"] for s in own]),
                    np.array([s["n_shingles"] for s in own]), np.frombuffer(b"".join(s["bits"] for s in own), np.uint8).reshape(-1, w))
                for w, own in widths.items()}

    others = by_width(right)
    for width_a, (ids_a, roots_a, sizes_a, bits_a) in by_width(left).items():
        for width_b, (ids_b, roots_b, sizes_b, bits_b) in others.items():
            if 100 * min(sizes_a.max(), sizes_b.max()) < percent * max(sizes_a.min(), sizes_b.min()):
                continue
            folded = _fold(bits_b, min(width_a, width_b))
            for set_id, root, size, bits in zip(ids_a, roots_a, sizes_a, bits_a):
                near = (roots_b != root) & is_linked(overlap_bound(size, sizes_b, bits, folded), size, sizes_b, percent)
                for other in ids_b[near]:
                    yield max(int(set_id), int(other)), min(int(set_id), int(other))


def _block_pairs(placed: DataFrame, sets: DataFrame, percent: int, block: int = 512) -> DataFrame:
    """All pairs ``(a, b)`` of open tiles that may link, found by comparing the tiles block by block."""
    member = F.struct("set_id", "root", "n_shingles", "bits")
    blocks = materialize(placed.join(sets.select("set_id", "n_shingles", "bits"), "set_id")
                         .groupBy("tile", F.pmod(F.xxhash64("set_id"), F.ceil(F.col("n") / block)).alias("part"))
                         .agg(F.collect_list(member).alias("members")), "blocks")
    other = blocks.select("tile", F.col("part").alias("other_part"), F.col("members").alias("others"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: set[tuple[int, int]] = set()
            for left, right in zip(batch.column(0), batch.column(1)):
                found.update(_near_in_blocks(left.as_py(), right.as_py(), percent))
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return (blocks.join(other, "tile").where("part <= other_part").select("members", "others")
            .mapInArrow(compare, "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                          percent: int = 80) -> DataFrame:
    """One row per document: ``key``, ``n_shingles``, ``component_id``, ``group_id`` and row hashes.

    Two documents are linked when their sets of ``size``-word runs have a Jaccard similarity
    of at least ``percent`` / 100; ``component_id`` is the least ``key`` among all documents
    reachable over links, the document's own included. Null and empty texts have no
    shingles, link with nothing and keep their own key. A null key never names a group that
    has another key. Repeated rows fall in one group.
    """
    rows = docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text")).withColumns(_row_keys("id", "text"))
    described = materialize(add_sets(rows, "text", size, percent), "sets")
    sets = materialize(described.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("id").alias("id"), F.first(F.struct("n_shingles", "keys", "bits", "row_1", "row_2")).alias("s"))
        .select("set_id", "id", "s.*"), "distinct-sets")
    members = sets.select(F.explode("keys").alias("tile"), "set_id")
    hubs = members.groupBy("tile").agg(
        F.min("set_id").alias("hub"), F.min(F.col("set_id").bitwiseXOR(F.col("tile"))).alias("second"),
        F.count("*").alias("n")).where("n > 1")
    tiles = materialize(members.join(hubs.select("tile", "hub", F.col("second").bitwiseXOR(F.col("tile")).alias("second")),
                                     "tile"), "tiles")
    groups = sets.select(F.col("set_id").alias("node"), F.col("set_id").alias("root")).where("false")
    for step in ("hub", "second", "blocks"):
        if step == "hub":
            pairs = tiles.select(F.col("set_id").alias("a"), F.col("hub").alias("b")).where("a != b")
        else:
            placed = _open_tiles(tiles, groups)
            pairs = _second_hub_pairs(placed) if step == "second" else _block_pairs(placed, sets, percent)
        if step != "blocks":
            pairs = _could_link(pairs.distinct(), sets, percent)
        pairs = materialize(pairs, "candidates")
        if pairs.isEmpty():
            continue
        involved = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        named = sets.join(involved, "set_id").select("set_id", "row_1", "row_2")
        texts = materialize(rows.join(named, ["row_1", "row_2"]).select("set_id", "text").dropDuplicates(["set_id"]),
                            "candidate-texts")
        found = materialize(_linked(pairs, texts, size, percent), "links")
        known = groups.select(F.col("node").alias("a"), F.col("root").alias("b"))
        groups = smallest_reachable(known.union(found))
    rooted = sets.select("set_id", "id").join(groups, F.col("set_id") == F.col("node"), "left") \
                 .select("set_id", "id", F.coalesce("root", "set_id").alias("root"))
    least = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    named = rooted.join(least, "root").select("set_id", "component_id", F.col("root").alias("group_id"))
    return described.join(named, "set_id", "left").select(
        F.col("id").alias(key), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
        "group_id", "row_1", "row_2")


def keep_one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                       percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the least ``key``.

    Documents without words all stay, apart from repeated rows, which count once.
    """
    found = near_duplicate_groups(docs, key, text, size, percent)
    leader = F.struct("row_1", "row_2")
    alone = found.where("n_shingles = 0").select("row_1", "row_2").distinct()
    # Of a group's documents with the least key (one, unless keys repeat) one stays.
    first = found.where((F.col("n_shingles") > 0) & F.col(key).eqNullSafe(F.col("component_id"))) \
                 .groupBy("group_id").agg(F.min(leader).alias("s")).select("s.*")
    staying = materialize(alone.union(first), "staying")
    rows = docs.withColumns({f"__{n}__": c for n, c in _row_keys(key, text).items()})
    kept = rows.join(staying, (F.col("__row_1__") == F.col("row_1")) & (F.col("__row_2__") == F.col("row_2")), "left_semi")
    return kept.dropDuplicates(["__row_1__", "__row_2__"]).select(*[F.col(f"`{c}`") for c in docs.columns])
