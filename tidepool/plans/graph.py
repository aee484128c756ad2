"""Friendship-graph jobs over ``member_profiles``, ``friend_edges`` and the delete topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import graph as G
from tidepool.plans._common import output_dir, table


def graph_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vertex listing: member profiles plus every edge endpoint without a profile."""
    return G.graph_vertices(table(spark, base_dir, "member_profiles"), table(spark, base_dir, "friend_edges"))


def graph_triplets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each friendship edge with the nicknames of both endpoints."""
    return G.graph_triplets(table(spark, base_dir, "friend_edges"), table(spark, base_dir, "member_profiles"))


def graph_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vertex and edge counts of the friendship graph."""
    return G.graph_counts(graph_build(spark, base_dir), table(spark, base_dir, "friend_edges"))


def graph_filter_edges(spark: SparkSession, base_dir: str, above: int = 1000) -> DataFrame:
    return G.graph_filter_edges(table(spark, base_dir, "friend_edges"), above)


def graph_sort_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Friendship edges by descending weight with their 1-based position."""
    return G.graph_sort_edges(table(spark, base_dir, "friend_edges"))


def deletion_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    msgs = table(spark, base_dir, "topic_records").where(F.col("topic") == "friend_delete")
    return G.parse_deletions(msgs)


def unfriend(spark: SparkSession, base_dir: str, dest: str | None = None) -> DataFrame:
    """Friend edges after all deletion requests, written to a fresh location."""
    edges = table(spark, base_dir, "friend_edges")
    left = G.unfriend(edges, deletion_requests(spark, base_dir))
    path = dest or output_dir(spark, "friend_edges")
    left.write.mode("errorifexists").parquet(path)
    return spark.read.schema(edges.schema).parquet(path)


def friend_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of friends, direct or through others, that each member belongs to."""
    return G.friend_groups(graph_build(spark, base_dir), table(spark, base_dir, "friend_edges"))
