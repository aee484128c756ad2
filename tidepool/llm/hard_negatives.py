"""Hard negatives for contrastive training: near misses of another label.

Vectors are stored in blocks of one label, ordered by their angles to a few reference directions, and each
block keeps the range of its angles to every reference. By the triangle inequality the angle
between an anchor and any vector of a block is at least the gap between their angles to a
reference and at most their sum. The cosines of these limits times the norms, widened for
rounding, bound the block's scores, and only blocks whose bounds reach an anchor's window are
scored, in whole numbers.

Anchors meet the blocks in shards: each block belongs to one shard, every shard gets all anchors,
and each task keeps only the best partners of an anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.sources.sinks import materialize

BLOCK = 4096  # vectors
ANCHORS = 512  # in a block of anchors
SHARD = 64  # blocks
REFERENCES = 16
_SLACK = 1e-6  # radians, and share of the norms' product; far above the rounding errors of angles and cosines


def angles(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angles of each vector to each reference; any value will do for a vector of zeros, whose scores are 0."""
    lengths = np.linalg.norm(vectors, axis=1)[:, None] * np.linalg.norm(references, axis=1)
    return np.arccos(np.clip(vectors @ references.T / np.where(lengths > 0, lengths, 1), -1, 1))


def score_bounds(at: np.ndarray, norms: np.ndarray, low: np.ndarray, high: np.ndarray, least: float,
                 most: float) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible score of each anchor (its angles ``at``, its norm) in a block with these limits."""
    nearest = np.maximum(np.maximum(low - at, at - high), 0).max(axis=1) - _SLACK
    farthest = np.minimum(at + high, 2 * np.pi - at - low).min(axis=1) + _SLACK
    top, bottom = np.cos(np.maximum(nearest, 0)), np.cos(np.minimum(farthest, np.pi))
    margin = 1 + _SLACK * norms * most
    return (np.where(bottom < 0, bottom * most, bottom * least) * norms - margin,
            np.where(top > 0, top * most, top * least) * norms + margin)


def scores(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of vectors of whole numbers, as floats wide enough to hold every partial sum."""
    most = np.linalg.norm(anchors, axis=1).max() * np.linalg.norm(vectors, axis=1).max()
    kind = np.float32 if most < 1 << 23 else np.float64
    return anchors.astype(kind) @ vectors.astype(kind).T


class Best:
    """The first ``count`` partners of each query, by falling score and rising id."""

    def __init__(self, queries: int, count: int):
        self.count = count
        self.query, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.full(queries, -np.inf)  # the last kept score, once there are enough

    def offer(self, queries: np.ndarray, found: np.ndarray, ids: np.ndarray) -> None:
        """``found`` holds a row of scores for each of ``queries``, minus infinity where a partner doesn't count."""
        least = self.least[queries]
        fresh = np.flatnonzero(np.isinf(least))
        if len(ids) > self.count and len(fresh):
            least[fresh] = np.partition(found[fresh], len(ids) - self.count, axis=1)[:, len(ids) - self.count]
        row, column = np.nonzero((found >= least[:, None]) & np.isfinite(found))
        query = np.concatenate([self.query, queries[row]])
        score = np.concatenate([self.score, found[row, column].astype(np.int64)])
        partner = np.concatenate([self.id, ids[column]])
        order = np.lexsort((partner, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[place < self.count]
        self.query, self.score, self.id = query[place < self.count], score[kept], partner[kept]
        full = place == self.count - 1
        self.least[query[full]] = score[order[full]]


def _usable(vectors: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """``(id, label, vector)`` of complete rows."""
    rows = vectors.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{label}`").cast("string").alias("label"),
                          F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)


def _in_blocks(rows: DataFrame, references: np.ndarray, scale: int, size: int) -> DataFrame:
    """Vectors of one label and similar angles packed together, as whole numbers."""
    width = references.shape[1]

    def place(vectors: pa.Array) -> pa.Array:
        near = angles(vectors.flatten().to_numpy().reshape(-1, width), references)
        return pa.StructArray.from_arrays([pa.array(near.argmin(axis=1), pa.int32()), pa.array(near.min(axis=1), pa.float64())],
                                          names=["nearest", "angle"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(table: pa.Table) -> pa.RecordBatch:
            vectors = np.floor(scale * table.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, width))
            small = vectors.astype(np.float32)
            raw = (small if (small == vectors).all() else vectors).tobytes()
            ids = table.column("id").to_pylist()
            return pa.RecordBatch.from_pylist([{"label": table.column("label")[0].as_py(), "ids": ids, "vectors": raw}], schema=schema)

        schema = pa.schema([("label", pa.string()), ("ids", pa.list_(pa.int64())), ("vectors", pa.binary())])
        held, last = None, None
        for batch in batches:
            ids = batch.column("id").to_pylist()
            batch = batch.filter(pa.array([a != b for a, b in zip(ids, [last, *ids])], pa.bool_()))  # repeated rows stand together
            last = ids[-1] if ids else last
            held = pa.concat_tables([held, pa.Table.from_batches([batch])]) if held else pa.Table.from_batches([batch])
            while held.num_rows:
                labels = held.column("label").to_numpy()
                same = int(np.argmax(np.append(labels != labels[0], True)))
                if same == held.num_rows and same < size:
                    break
                yield packed(held.slice(0, min(same, size)))
                held = held.slice(min(same, size))
        if held and held.num_rows:
            yield packed(held)

    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
    placed = rows.withColumn("vector", filled).withColumn("at", F.arrow_udf(place, "nearest int, angle double")("vector"))
    order = ["label", "at.nearest", "at.angle", "id"]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).select("label", "id", "vector").mapInArrow(
        pack, "label string, ids array<long>, vectors binary").withColumn("block", F.monotonically_increasing_id())


def _matrix(raw: bytes, rows: int, width: int) -> np.ndarray:
    return np.frombuffer(raw, "<f4" if len(raw) == 4 * rows * width else "<f8").reshape(rows, width)


def _met(anchors: DataFrame, blocks: DataFrame, same_label: bool) -> DataFrame:
    """Every block of anchors with every block of vectors that has the same label, or another one.

    The anchors are copied to every shard, so the sides are merged: a broadcast would gather all the copies on the driver.
    A task holds one shard's vectors, of which there are never more than ``SHARD`` blocks on average.
    """
    shards = max(int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(blocks.count() / SHARD))
    left = anchors.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).withColumnRenamed("label", "own_label")
    right = blocks.select(F.pmod(F.xxhash64("block"), F.lit(shards)).cast("int").alias("shard"), "label",
                          F.col("ids").alias("block_ids"), F.col("vectors").alias("block_vectors"))
    labels = F.col("own_label") == F.col("label")
    return left.hint("merge").join(right, "shard").where(labels if same_label else ~labels).drop("shard", "own_label", "label", "block")


def _search(pairs: DataFrame, references: np.ndarray, count: int) -> DataFrame:
    """The ``count`` best partners of every anchor, or of each of its ``windows`` (lowest and highest score), per task."""
    width = references.shape[1]
    windowed = "windows" in pairs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = best = None

        def result() -> pa.RecordBatch:
            owner, low = (owners[best.query], best.query - opens[owners[best.query]])
            return pa.RecordBatch.from_arrays([pa.array(ids[owner]), pa.array(low, pa.int64()), pa.array(best.id), pa.array(best.score)],
                                              names=["anchor_id", "window", "partner_id", "score"])

        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch.column(name)[row] for name in batch.schema.names}
                if one["ids"].values != last:  # the blocks that one block of anchors meets follow each other
                    if best:
                        yield result()
                    last = one["ids"].values
                    ids = last.to_numpy()
                    anchors = _matrix(one["vectors"].as_py(), len(ids), width)
                    at, norms = angles(anchors.astype(float), references), np.linalg.norm(anchors.astype(float), axis=1)
                    spans = one["windows"].as_py() if windowed else [[{"low": None, "high": None}]] * len(ids)
                    owners = np.repeat(np.arange(len(ids)), [len(s) for s in spans])
                    opens = np.searchsorted(owners, np.arange(len(ids)))
                    low, high = (np.array([end if w[k] is None else w[k] for s in spans for w in s], float)
                                 for k, end in (("low", -np.inf), ("high", np.inf)))
                    best = Best(len(owners), count)
                others = one["block_ids"].values.to_numpy()
                vectors = _matrix(one["block_vectors"].as_py(), len(others), width)
                near, lengths = angles(vectors.astype(float), references), np.linalg.norm(vectors.astype(float), axis=1)
                least, most = score_bounds(at, norms, near.min(axis=0), near.max(axis=0), lengths.min(), lengths.max())
                open_ = np.flatnonzero((most[owners] >= np.maximum(low, best.least)) & (least[owners] <= high))
                if not len(open_):
                    continue
                scored, which = np.unique(owners[open_], return_inverse=True)
                found = scores(anchors[scored], vectors)
                found[ids[scored][:, None] == others] = -np.inf
                found = found[which]
                found[(found < low[open_, None]) | (found > high[open_, None])] = -np.inf
                best.offer(open_, found, others)
        if best:
            yield result()

    return pairs.mapInArrow(run, "anchor_id long, window long, partner_id long, score long")


def _first(found: DataFrame, by: list[str], count: int) -> DataFrame:
    rank = F.expr(f"row_number() over (partition by {', '.join(by)} order by score desc, partner_id)")
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   scale: int = 256, positives: int = 5, negatives: int = 3, least_percent: int = 50,
                   most_percent: int = 95) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the rows that meet ``anchors``.

    A score is the inner product of two vectors whose components became floor(scale * x); equal scores go by the
    smaller id. Each anchor has its ``positives`` best others of the same label, and each of them the ``negatives``
    best rows of other labels that score ``least_percent`` to ``most_percent`` of the positive's score.

    Rows with a null key or label, or a null or non-finite component take no part. Shorter vectors are filled up with
    zeros. Rows with the anchor's own key are no partners. Scores are exact up to 2^53.
    """
    rows = _usable(vectors, key, vector, label)
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    picked = rows.select("vector").orderBy(F.xxhash64("id"), "id").limit(REFERENCES).collect()
    references = np.zeros((max(1, len(picked)), width))
    for k, (values,) in enumerate(picked):
        references[k, :len(values)] = values
    blocks = materialize(_in_blocks(rows, references, scale, BLOCK), "vector-blocks")
    chosen = materialize(_in_blocks(_usable(vectors.where(anchors), key, vector, label), references, scale, ANCHORS), "anchor-blocks")

    near = materialize(_first(_search(_met(chosen, blocks, True), references, positives), ["anchor_id"], positives), "positives")
    window = F.struct("rank", F.expr(f"({least_percent} * score + 99) div 100").alias("low"),
                      F.expr(f"{most_percent} * score div 100").alias("high"))
    windows = (near.where("score >= 0").groupBy("anchor_id").agg(F.sort_array(F.collect_list(window)).alias("windows")))
    of_block = (chosen.select("block", F.posexplode("ids").alias("place", "anchor_id")).join(windows.hint("merge"), "anchor_id", "left")
                .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("place", "windows"))).alias("all"))
                .select("block", F.transform("all", lambda a: F.coalesce(a["windows"], F.array())).alias("windows")))
    far = _search(_met(chosen.join(of_block.hint("merge"), "block"), blocks, False), references, negatives)
    mined = _first(far, ["anchor_id", "window"], negatives).withColumns({"place": F.col("window") + 1, "negative_score": F.col("score")})
    return (mined.select("anchor_id", "place", "rank", F.col("partner_id").alias("negative_id"), "negative_score")
            .join(near.select("anchor_id", F.col("rank").alias("place"), F.col("partner_id").alias("positive_id"),
                              F.col("score").alias("positive_score")).hint("merge"), ["anchor_id", "place"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
