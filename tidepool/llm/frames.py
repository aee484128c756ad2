"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH = 8 << 20  # bytes


def with_columns_replaced(df: DataFrame, added: dict[str, Column]) -> DataFrame:
    """``df`` plus ``added``; a column of ``df`` with the same name in any case gives way."""
    taken = {n.lower() for n in added}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken],
                     *[e.alias(n) for n, e in added.items()])


def bound_batches(spark: SparkSession) -> None:
    """Limit the bytes that travel to a Python worker at once, as texts may be long.

    Spark's default of 64 MB a batch is held several times over, by the executor and by each of its workers.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(spark.conf.get(name).rstrip("b")) > BATCH:
        spark.conf.set(name, str(BATCH))


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside remove their shuffle files when they end, not whenever the JVM collects its garbage.

    This suits results that are stored or collected at once; a second action on the same rows would shuffle again.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def add_in_python(df: DataFrame, inputs: str | list[str], added: str,
                  make: Callable[..., list[pa.Array]], drop: str | list[str] = ()) -> DataFrame:
    """``df`` plus the columns ``added`` (a DDL schema) that ``make`` derives from the ``inputs``.

    Arrow batches of bounded bytes go through Python. ``make`` gets one array per input;
    strings arrive as their UTF-8 bytes. Clashing columns of ``df`` give way to the added ones.
    The columns ``drop`` are left out; inputs that aren't needed any more then don't travel back.
    """
    bound_batches(df.sparkSession)
    inputs = [inputs] if isinstance(inputs, str) else inputs
    extra = StructType.fromDDL(added)
    taken = {f.name.lower() for f in extra} | {c.lower() for c in ([drop] if isinstance(drop, str) else drop)}
    kept = [f for f in df.schema.fields if f.name.lower() not in taken]
    schema = StructType(kept + extra.fields)
    names = [f.name for f in kept]
    sent = names + [c for c in inputs if c not in names]  # an input that gives way is still sent
    places = [sent.index(c) for c in inputs]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(k) for k in places]
            new = make(*[c.cast(pa.binary()) if pa.types.is_string(c.type) else c for c in columns])
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(names)], *new], names=[f.name for f in schema])

    return df.select(*[F.col(f"`{c}`") for c in sent]).mapInArrow(run, schema)
