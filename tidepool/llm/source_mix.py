"""Interleaving of sources in proportion to target weights by Pfair scheduling.

Every source is cut into blocks of equally many documents. Block ``i`` (from 0) of a source
with share ``w`` of all slots is released at slot ``floor(i / w)`` and due by slot
``ceil((i + 1) / w)``. Giving every slot to the released block with the earliest deadline
meets all deadlines, so after any number of slots a source is less than one block away from
its exact share. Shares are exact fractions of whole numbers, so nothing drifts however long
the order gets. The driver takes one step for each block and keeps one entry for each source;
documents stay distributed.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.frames import with_columns_replaced
from tidepool.session import fresh_dir
from tidepool.sources.sinks import materialize

UNLISTED = 0.001  # weight of all unlisted sources together, relative to the listed ones
NO_SOURCE = "(no source)"
STORED = 1 << 20  # blocks of the schedule that the driver hands over at once


def target_weights(sizes: dict[str, int], weights: dict[str, float] | None, flatten: float) -> list[int]:
    """The weight of each source of ``sizes`` (its number of documents) as a whole number.

    Without ``weights`` a source weighs ``n ** flatten``. Sources that ``weights`` doesn't
    list share ``UNLISTED`` of the listed weight in these proportions.
    """
    flat = {s: float(n) ** flatten for s, n in sizes.items()}
    listed = {s: float(weights[s]) for s in sizes if weights and weights.get(s, 0) > 0}
    if listed:
        rest = sum(w for s, w in flat.items() if s not in listed)
        flat = {s: listed[s] if s in listed else w / rest * UNLISTED * sum(listed.values()) for s, w in flat.items()}
    # Floats are fractions with a power of two below the line, so the largest one is a common denominator.
    ratios = [w.as_integer_ratio() for w in flat.values()]
    common = max((below for _, below in ratios), default=1)
    return [above * (common // below) for above, below in ratios]


def earliest_deadline_order(blocks: list[int], weights: list[int]) -> Iterator[tuple[int, int]]:
    """``(source, block)`` in the order of their slots, for sources of so many ``blocks`` and such ``weights``."""
    total = sum(weights)
    done = [0] * len(blocks)

    def deadline(k: int) -> int:
        return -(-(done[k] + 1) * total // weights[k])

    ready = [(deadline(k), k) for k in range(len(blocks))]
    heapify(ready)
    waiting: list[tuple[int, int]] = []
    slot = 0
    while ready or waiting:
        if not ready:  # the slots up to the next release belong to sources that have run out
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            k = heappop(waiting)[1]
            heappush(ready, (deadline(k), k))
        k = heappop(ready)[1]
        yield k, done[k]
        slot += 1
        done[k] += 1
        if done[k] < blocks[k]:
            heappush(waiting, (done[k] * total // weights[k], k))


def block_schedule(counts: DataFrame, weights: dict[str, float] | None, flatten: float, block_docs: int) -> DataFrame:
    """``(source, block, slot)`` for every block of the sources in ``counts`` (``source``, ``n``)."""
    spark = counts.sparkSession
    found = counts.groupBy("source").agg(F.sum("n").alias("n")).orderBy("source").toArrow()
    names = found["source"].combine_chunks()
    sizes = dict(zip(names.to_pylist(), found["n"].to_pylist()))
    order = earliest_deadline_order([-(-n // block_docs) for n in sizes.values()], target_weights(sizes, weights, flatten))
    path = fresh_dir(spark, "source-schedule")
    slot = 0
    while (part := list(islice(order, STORED))) or slot == 0:
        sources, blocks = zip(*part) if part else ((), ())
        table = pa.table({"source": names.take(pa.array(sources, pa.int64())), "block": pa.array(blocks, pa.int64()),
                          "slot": pa.array(range(slot, slot + len(part)), pa.int64())})
        spark.createDataFrame(table).write.mode("append").parquet(path)
        slot += len(part)
        if len(part) < STORED:
            break
    return spark.read.schema("source string, block long, slot long").parquet(path)


def mix_sources(docs: DataFrame, source: str = "source", key: str = "doc_id",
                weights: dict[str, float] | None = None, flatten: float = 0.5,
                block_docs: int = 64, buckets: int = 1024) -> DataFrame:
    """``docs`` plus ``mix_slot``, ``mix_stream`` and ``mix_rank``: their place in the training order.

    Reading in order of (``mix_slot``, ``mix_rank``) yields every source in proportion to its
    weight, off by less than one block of ``block_docs`` documents, for as long as all
    sources last; a source that runs out leaves its slots to the others. ``mix_stream`` names
    the source and ``mix_rank`` counts its documents, which come in the order of a hash of
    ``key``. Every row is kept exactly once, repeated rows and rows without key too. Rows
    without a source form a source of their own; listed weights of absent sources have no
    effect, unlisted sources share a thousandth of the listed weight.
    """
    name = F.coalesce(F.col(f"`{source}`").cast("string"), F.lit(NO_SOURCE))
    spot = F.xxhash64(F.col(f"`{key}`"))
    counts = materialize(docs.groupBy(name.alias("source"), F.pmod(spot, F.lit(buckets)).alias("bucket"))
                         .agg(F.count("*").alias("n")), "source-counts")
    schedule = block_schedule(counts, weights, flatten, block_docs)
    # Documents are numbered inside (source, bucket) parts; the parts before tell where a part starts.
    before = F.sum("n").over(Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    parts = counts.withColumn("start", F.coalesce(before, F.lit(0)))
    first = F.floor(F.col("start") / block_docs)
    blocks = F.sequence(first, F.floor((F.col("start") + F.col("n") - 1) / block_docs))
    # A source's slots grow with its blocks, so sorting them puts them in the order of the blocks.
    parts = (parts.select("source", "bucket", "start", F.explode(blocks).alias("block")).join(schedule, ["source", "block"])
             .groupBy(F.col("source").alias("__source__"), F.col("bucket").alias("__bucket__"), F.col("start").alias("__start__"))
             .agg(F.sort_array(F.collect_list("slot")).alias("__slots__")))
    placed = docs.withColumns({"__name__": name, "__spot__": spot, "__part__": F.pmod(spot, F.lit(buckets))})
    inside = Window.partitionBy("__name__", "__part__").orderBy("__spot__", F.col(f"`{key}`"))
    placed = placed.withColumn("__at__", F.row_number().over(inside) - 1)
    placed = placed.join(parts, (F.col("__name__") == F.col("__source__")) & (F.col("__part__") == F.col("__bucket__")))
    rank = F.col("__start__") + F.col("__at__")
    turn = F.floor(rank / block_docs) - F.floor(F.col("__start__") / block_docs)
    mixed = with_columns_replaced(placed, {"mix_slot": F.col("__slots__")[turn.cast("int")], "mix_stream": F.col("__name__"),
                                           "mix_rank": rank.cast("long")})
    own = {"mix_slot", "mix_stream", "mix_rank"}
    return mixed.select(*[f"`{c}`" for c in docs.columns if c.lower() not in own], "mix_slot", "mix_stream", "mix_rank")
