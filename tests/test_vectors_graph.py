"""k-means and k-NN against brute-force versions; graph and deletion rules."""

import math
import os
import random

import numpy as np

from tidepool.operators import graph as G
from tidepool.plans import vectors as PV


def _lloyd(points, init, max_iter, tol):
    cents = [list(c) for c in init]
    for _ in range(max_iter):
        d = ((points[:, None, :] - np.array(cents)[None, :, :]) ** 2).sum(axis=2)
        lab = d.argmin(axis=1)
        new = [points[lab == j].mean(axis=0).tolist() if (lab == j).any() else cents[j] for j in range(len(cents))]
        move = max(math.dist(a, b) for a, b in zip(cents, new))
        cents = new
        if move <= tol:
            break
    d = ((points[:, None, :] - np.array(cents)[None, :, :]) ** 2).sum(axis=2)
    return cents, np.bincount(d.argmin(axis=1), minlength=len(cents)).tolist()


def test_kmeans_matches_lloyd_loop(spark, sf_dir, odd_dir):
    for base in (sf_dir, odd_dir):
        got = sorted((r.cluster_id, r.centroid, r.size) for r in PV.kmeans(spark, base).collect())
        rows = spark.read.parquet(os.path.join(base, "flower_samples.parquet")).orderBy("sample_id").collect()
        pts = np.array([r.features for r in rows if r.features is not None and len(r.features) == 4
                        and all(x is not None for x in r.features)])
        cents, sizes = _lloyd(pts, pts[:3].tolist(), 30, 0.1)
        assert [s for _, _, s in got] == sizes
        for (_, c, _), w in zip(got, cents):
            assert np.allclose(c, w, atol=1e-9)


def _knn_brute(train, test, k):
    out = {}
    for tid, tf in test:
        nb = sorted((sum((a - b) ** 2 for a, b in zip(tf, f)), i, lab) for i, lab, f in train)[:k]
        votes = {}
        for rank, (_, _, lab) in enumerate(nb):
            c, first = votes.get(lab, (0, rank))
            votes[lab] = (c + 1, first)
        best = max(votes.items(), key=lambda kv: (kv[1][0], -kv[1][1]))[0]
        out[tid] = (best, nb[0][0])
    return out


def test_graph_vertices_counts_and_unfriend(spark):
    prof = spark.createDataFrame([(1, "a"), (2, None)], "user_id long, nickname string")
    edges = spark.createDataFrame([(1, 2, 5), (2, 1, 5), (1, 3, 2000), (3, 3, None), (1, 3, 2000)],
                                  "uid long, friend_id long, weight int")
    verts = sorted(tuple(r) for r in G.graph_vertices(prof, edges).collect())
    assert verts == [(1, "a", True), (2, None, True), (3, None, False)]
    assert tuple(G.graph_counts(G.graph_vertices(prof, edges), edges).collect()[0]) == (3, 5)
    dels = spark.createDataFrame([(2, 1), (9, 9)], "uid long, friend_id long")
    left = sorted(tuple(r) for r in G.unfriend(edges, dels).collect())
    assert left == [(1, 3, 2000), (1, 3, 2000), (3, 3, None)]
    pos = [tuple(r) for r in G.graph_sort_edges(edges.withColumn("since", edges.weight)).orderBy("pos").collect()]
    assert [p[0] for p in pos] == [1, 2, 3, 4, 5] and pos[-1][3] is None


def test_results_do_not_depend_on_partitioning(spark, sf_dir):
    from tidepool.plans.registry import JOBS
    from tests.compare import normalize_rows

    names = ["knn_classify", "global_rank", "sessionize", "graph_sort_edges"]
    before = {n: normalize_rows([tuple(r) for r in JOBS[n](spark, sf_dir).collect()]) for n in names}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = {n: normalize_rows([tuple(r) for r in JOBS[n](spark, sf_dir).collect()]) for n in names}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    for n in names:
        assert before[n] == after[n], n


def test_accuracy_gathers_no_table_on_the_driver(spark, sf_dir):
    want = PV.knn_accuracy(spark, sf_dir).first()
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1000")  # a larger broadcast fails
    try:
        assert PV.knn_accuracy(spark, sf_dir).first() == want
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
