"""Property-graph queries over a vertex table and an edge table, and friendship deletion.

Vertices are ``(id, attributes...)`` and edges ``(src, dst, attributes...)`` DataFrames.
Edge endpoints without a vertex row are vertices too, with null attributes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.sequences import with_global_position
from tidepool.sources.sinks import materialize


def graph_vertices(profiles: DataFrame, edges: DataFrame, id_col: str = "user_id",
                   src: str = "uid", dst: str = "friend_id") -> DataFrame:
    """``(id, nickname, has_profile)``: every profile plus every endpoint without one."""
    known = profiles.select(F.col(id_col).alias("id"), "nickname", F.lit(True).alias("has_profile"))
    ends = edges.select(F.col(src).alias("id")).unionByName(edges.select(F.col(dst).alias("id")))
    ends = ends.where(F.col("id").isNotNull()).distinct()
    extra = ends.join(known.select("id"), "id", "left_anti").select(
        "id", F.lit(None).cast("string").alias("nickname"), F.lit(False).alias("has_profile"))
    return known.unionByName(extra)


def graph_triplets(edges: DataFrame, profiles: DataFrame, id_col: str = "user_id",
                   src: str = "uid", dst: str = "friend_id") -> DataFrame:
    """Every edge with the nickname of both endpoints (null without a profile)."""
    p = profiles.select(F.col(id_col).alias("_id"), F.col("nickname"))
    s = p.select(F.col("_id").alias("_sid"), F.col("nickname").alias("src_nickname"))
    d = p.select(F.col("_id").alias("_did"), F.col("nickname").alias("dst_nickname"))
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), "weight")
    return (e.join(s, e["src"] == s["_sid"], "left").join(d, e["dst"] == d["_did"], "left")
            .select("src", "dst", "weight", "src_nickname", "dst_nickname"))


def graph_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """One row ``(vertex_count, edge_count)`` from a single aggregation over both tables."""
    tagged = (vertices.select(F.lit(1).alias("_v"), F.lit(0).alias("_e"))
              .unionByName(edges.select(F.lit(0).alias("_v"), F.lit(1).alias("_e"))))
    return tagged.agg(F.coalesce(F.sum("_v"), F.lit(0)).cast("long").alias("vertex_count"),
                      F.coalesce(F.sum("_e"), F.lit(0)).cast("long").alias("edge_count"))


def graph_filter_edges(edges: DataFrame, above: int = 1000, weight: str = "weight") -> DataFrame:
    """Edges whose weight is strictly above ``above`` (null weights excluded)."""
    return edges.where(F.col(weight) > F.lit(above))


def graph_sort_edges(edges: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """Edges by descending weight (nulls last), then ``uid, friend_id, since``, with ``pos``."""
    order = order or [F.col("weight").desc_nulls_last(), F.col("uid").asc(),
                      F.col("friend_id").asc(), F.col("since").asc()]
    return with_global_position(edges, order, "pos")


def unfriend(edges: DataFrame, deletions: DataFrame, src: str = "uid", dst: str = "friend_id") -> DataFrame:
    """Edges left after deleting each requested pair in both directions.

    The requests and their mirror images are made distinct and removed with one anti
    join; requests naming no edge change nothing, and every other row survives as is.
    """
    pairs = (deletions.select(F.col(src).alias("_a"), F.col(dst).alias("_b"))
             .unionByName(deletions.select(F.col(dst).alias("_a"), F.col(src).alias("_b")))
             .where(F.col("_a").isNotNull() & F.col("_b").isNotNull()).distinct())
    cond = (edges[src] == pairs["_a"]) & (edges[dst] == pairs["_b"])
    return edges.join(pairs, cond, "left_anti")


def parse_deletions(messages: DataFrame) -> DataFrame:
    """Deletion requests ``{"uid", "friend_id"}`` from JSON messages; unparsable ones dropped."""
    parsed = F.from_json(F.col("value"), "uid bigint, friend_id bigint")
    return (messages.select(parsed.alias("_r"))
            .select(F.col("_r.uid").alias("uid"), F.col("_r.friend_id").alias("friend_id"))
            .where(F.col("uid").isNotNull() & F.col("friend_id").isNotNull()))


def _point_at_roots(edges: DataFrame) -> bool:
    """Whether every node ``a`` has a single edge and leads to a node that leads nowhere."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")) \
                .union(edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into")) \
               .where("out > 0 and out + into > 1").isEmpty()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (``a``, ``b``): the least node it is connected to.

    Each pass links every node's larger neighbours to its least one, then every node's
    smaller neighbours to the least of them, which halves distances; it ends when all
    edges point at roots. A node with very many neighbours is split by the partial
    aggregation and by skew handling of the join.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a != b").distinct(), "links")
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = materialize(large.distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                              F.col("m").alias("b"))
        small = materialize(small.where("a != b").distinct(), "links")
        edges = small
        if _point_at_roots(edges):
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")) \
                .union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def friend_groups(vertices: DataFrame, edges: DataFrame, src: str = "uid", dst: str = "friend_id") -> DataFrame:
    """``(id, group_id, group_size)``: vertices joined by chains of edges share the least id among them.

    Direction doesn't matter, and a vertex without edges is a group of its own. One group may
    hold most vertices; its rows meet their size in a join that adaptive execution splits.
    """
    links = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a is not null and b is not null")
    placed = vertices.select("id").join(smallest_reachable(links), F.col("id") == F.col("node"), "left") \
                     .select("id", F.coalesce("root", "id").alias("group_id"))
    return placed.join(placed.groupBy("group_id").agg(F.count("*").alias("group_size")), "group_id") \
                 .select("id", "group_id", "group_size")
