"""Hard negatives against sorting all scores, and score bounds against the scores themselves."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.llm import hard_negatives as H

COLUMNS = "vec_id long, embedding array<float>, label int, score string, rank string, block string"


def mined(rows, every, positives, negatives):
    usable = {}
    for key, vector, label, *_ in rows:
        if None not in (key, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            usable[key] = ([math.floor(256 * float(np.float32(x))) for x in vector], label)
    out = []
    for key, (vector, label) in usable.items():
        if key % every:
            continue
        order = sorted((-sum(a * b for a, b in zip(vector, v)), k) for k, (v, _) in usable.items() if k != key)
        for s, positive in [x for x in order if usable[x[1]][1] == label][:positives]:
            far = [x for x in order if usable[x[1]][1] != label and 50 * -s <= 100 * -x[0] <= 95 * -s][:negatives]
            out += [(key, positive, k + 1, other, -s, -t) for k, (t, other) in enumerate(far)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.1, 1.0])
def test_equals_sorting_all_scores(spark, spread, monkeypatch):
    monkeypatch.setattr(H, "BLOCK", 16)
    monkeypatch.setattr(H, "ANCHORS", 4)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 6))
    rows = [(k, (centres[k % 4] + spread * rng.normal(size=6)).tolist(), int(rng.integers(3)), None, None, None) for k in range(200)]
    rows += [(300 + k, rows[10][1], k % 2, None, None, None) for k in range(40)]  # one vector many times
    rows += [(400, None, 1, None, None, None), (410, [1.0] * 6, None, None, None, None), (None, [1.0] * 6, 1, None, None, None),
             (420, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1, None, None, None), (430, [math.nan] * 6, 1, None, None, None),
             (440, [math.inf] * 6, 1, None, None, None), (450, [0.0] * 6, 1, None, None, None), (460, [], 2, None, None, None)]
    got = H.hard_negatives(spark.createDataFrame(rows + rows[:7], COLUMNS), F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == mined(rows, 10, 5, 3)


def test_empty_table(spark):
    assert H.hard_negatives(spark.createDataFrame([], COLUMNS), F.lit(True)).collect() == []


def test_bounds_hold_every_score_and_rule_blocks_out():
    rng = np.random.default_rng(2)
    references = rng.normal(size=(6, 8))
    ruled_out = 0
    for k in range(200):
        block = np.floor(256 * (rng.normal(size=8) + 0.05 * rng.normal(size=(20, 8))))
        anchors = np.floor(256 * rng.normal(size=(10, 8)))
        anchors[0], anchors[1], anchors[2] = block[3], -block[3], 0
        near, norms = H.angles(block, references), np.linalg.norm(block, axis=1)
        low, high = H.score_bounds(H.angles(anchors, references), np.linalg.norm(anchors, axis=1), near.min(axis=0),
                                   near.max(axis=0), norms.min(), norms.max())
        scores = H.scores(anchors, block)
        assert (scores >= low[:, None]).all() and (scores <= high[:, None]).all()
        ruled_out += (high < norms.max() * np.linalg.norm(anchors, axis=1) * 0.9).sum()
    assert ruled_out > 500


def test_no_copies_of_anchors_are_gathered_on_the_driver(spark):
    rng = np.random.default_rng(7)
    rows = [(k, rng.normal(size=6).tolist(), k % 3, None, None, None) for k in range(100)]
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1000")  # a larger broadcast fails
    try:
        got = H.hard_negatives(spark.createDataFrame(rows, COLUMNS), F.col("vec_id") % 10 == 0).collect()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert sorted(map(tuple, got)) == mined(rows, 10, 5, 3)
