"""Friendship deletions as a stream: the edge table is current after every micro-batch.

A batch writes its deletion requests and nothing else, so its work doesn't depend on how many
edges there are or how they are spread. Readers take the latest stored edge table and remove what
was requested since. Every ``compact_every`` batches the writer stores that result as a new edge
table, which keeps the requests to merge few.

Files lie in ``<root>/deleted/batch_id=<n>`` and ``<root>/edges/batch_id=<n>``, the edge table as of
batch ``n``. A repeated batch replaces its own requests, and deleting twice changes nothing more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidepool.operators.graph import parse_deletions, unfriend
from tidepool.sources.sinks import batch_folders

REQUESTS = "uid bigint, friend_id bigint"


def unfriend_batch_writer(start_edges: str, root: str, schema: StructType, compact_every: int = 100):
    """Store each batch's requests. ``start_edges`` must stay readable until the first edge table is stored."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parse_deletions(batch).distinct().write.mode("overwrite").parquet(f"{root}/deleted/batch_id={batch_id}")
        if (batch_id + 1) % compact_every == 0 and batch_id not in batch_folders(spark, f"{root}/edges"):
            (current_edges(spark, start_edges, root, schema).write.mode("overwrite")
             .parquet(f"{root}/edges/batch_id={batch_id}"))

    return write


def current_edges(spark: SparkSession, start_edges: str, root: str, schema: StructType) -> DataFrame:
    """The edge table as of the latest batch (the starting edges before any batch)."""
    tables = batch_folders(spark, f"{root}/edges")
    latest = max(tables, default=-1)
    edges = spark.read.schema(schema).parquet(tables.get(latest, start_edges))
    since = [path for batch, path in batch_folders(spark, f"{root}/deleted").items() if batch > latest]
    return unfriend(edges, spark.read.schema(REQUESTS).parquet(*since)) if since else edges
