"""Groups of connected members, against a plain union-find over the same edges."""

from tidepool.operators import graph as G
from tidepool.plans.graph import friend_groups


def _expected(ids, edges):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    groups = {}
    for i in ids:
        groups.setdefault(root(i), []).append(i)
    return sorted((i, r, len(g)) for r, g in groups.items() for i in g)


def test_chains_stars_and_loners(spark):
    chain = [(i, i + 1) for i in range(20, 60)]
    star = [(100, i) for i in range(101, 140)]
    edges = [*chain, *star, (7, 7), (3, 2), (2, 3), (2, 3), (139, 5)]
    ids = sorted({i for e in edges for i in e} | {1})
    got = G.friend_groups(spark.createDataFrame([(i,) for i in ids], "id long"),
                          spark.createDataFrame([*edges, (None, 4)], "uid long, friend_id long"))
    assert sorted(map(tuple, got.collect())) == _expected(ids, edges)


def test_no_edges(spark):
    got = G.friend_groups(spark.createDataFrame([(4,)], "id long"), spark.createDataFrame([], "uid long, friend_id long"))
    assert [tuple(r) for r in got.collect()] == [(4, 4, 1)]


def test_stored_friendships(spark, sf_dir):
    edges = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/friend_edges.parquet").select("uid", "friend_id").collect()]
    ids = {r[0] for r in spark.read.parquet(f"{sf_dir}/member_profiles.parquet").select("user_id").collect()}
    ids |= {i for e in edges for i in e}
    assert sorted(map(tuple, friend_groups(spark, sf_dir).collect())) == _expected(ids, edges)
