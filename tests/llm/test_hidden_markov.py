"""The hidden Markov model against plain recursions over one text at a time. All texts are made up for the tests."""

import os
import random
import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidepool.llm import hidden_markov as HM


def model_of(symbols, seed=3):
    rng = np.random.default_rng(seed)
    start, move, emit = rng.random(HM.STATES), rng.random((HM.STATES, HM.STATES)), rng.random((HM.STATES, symbols))
    return ((start / start.sum()).astype(np.float32), (move / move.sum(axis=1, keepdims=True)).astype(np.float32),
            (emit / emit.sum(axis=1, keepdims=True)).T.astype(np.float32))


def plain_counts(codes, start, move, emit):
    """Forward-backward over one whole text, and the text's log10 probability."""
    start, move, emit = (x.astype(float) for x in (start, move, emit))
    ahead, size = [], []
    for t, c in enumerate(codes):
        now = (ahead[-1] @ move if t else start) * emit[c]
        size.append(now.sum())
        ahead.append(now / now.sum())
    back, moves, emitted = np.ones(HM.STATES), np.zeros_like(move), np.zeros((HM.STATES, len(emit)))
    for t in range(len(codes) - 1, -1, -1):
        weight = ahead[t] * back
        emitted[:, codes[t]] += weight
        onward = emit[codes[t]] * back / size[t]
        if t:
            moves += move * np.outer(ahead[t - 1], onward)
            back = move @ onward
    return weight, moves, emitted, np.log10(size).sum()


def test_counts_and_likelihoods_cross_the_runs_of_long_texts():
    rng, model = np.random.default_rng(1), model_of(6)
    texts = [rng.integers(0, 6, n).astype(np.int32) for n in (601, 1, 1024, 1025, 30, 2048, 5000)]
    starts, moves, emitted, rare = HM._expected_counts(np.concatenate(texts), np.array([len(t) for t in texts]), *model)
    plain = [plain_counts(t, *model) for t in texts]
    assert moves.sum() == pytest.approx(sum(len(t) - 1 for t in texts), rel=1e-4)
    for got, k in ((starts, 0), (moves, 1), (emitted, 2)):
        np.testing.assert_allclose(got, sum(p[k] for p in plain), rtol=2e-3)
    np.testing.assert_allclose(rare.sum(axis=0), emitted[:, 5], rtol=1e-3)
    shares = np.ones(sum((t == 5).sum() for t in texts) * HM.STATES)
    np.testing.assert_allclose(HM._log10_likelihoods(texts, shares, model), [p[3] for p in plain], rtol=1e-6)


def test_rare_words_have_their_own_probabilities(spark):
    """Two kinds of text that share no word; only four words are frequent."""
    rng = random.Random(4)
    kinds = [[f"{name}{k}" for k in range(300)] for name in ("sun", "moon")]
    texts = [" ".join(["and", "so"] + [rng.choice(["day", "it"] if k % 2 else ["night", "he"]) if rng.random() < 0.5 else rng.choice(kinds[k % 2])
                                       for _ in range(40)]) for k in range(300)]
    mixed = " ".join(w for pair in zip(kinds[0][:30], kinds[1][:30]) for w in pair)
    tried = [mixed, *[" ".join(kind[:60]) for kind in kinds], "never seen", None, ""]
    docs = spark.createDataFrame([(k, t, 1.0, "x") for k, t in enumerate(tried + texts)], "id int, text string, codes double, `a.b` string")
    learns = F.col("id") >= len(tried)
    vocabulary = HM.learn_vocabulary(docs.where(learns), frequent=7)
    coded = HM.encode(docs, learns, vocabulary, spark.sparkContext.broadcast(vocabulary.symbols))
    model = HM.train(coded, vocabulary)
    rows = HM.learn_rare_words(coded, vocabulary, model).collect()
    assert len(rows) == vocabulary.rare_types and sum(r["n"] for r in rows) == vocabulary.rare_tokens
    total = np.sum([r["shares"] for r in rows], axis=0) + HM._share(0.0, vocabulary)
    np.testing.assert_allclose(total, 1, rtol=1e-3)
    found = HM.train_and_score(docs, learns, frequent=7).orderBy("id").collect()
    assert len(found) == len(tried + texts)
    assert found[0].__fields__ == ["id", "codes", "a.b", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    assert min(found[1]["score"], found[2]["score"]) > found[0]["score"] + 5  # the states know which rare words belong together
    assert [r["n_known"] for r in found[:6]] == [61, 61, 61, 1, 1, 1]
    assert found[4]["score"] == found[5]["score"] < 0


def test_no_training_rows(spark):
    docs = spark.createDataFrame([("one two",), (None,)], "text string")
    found = HM.train_and_score(docs, F.lit(False)).collect()
    assert [r["n_known"] for r in found] == [0, 0] and all(np.isfinite(r["score"]) for r in found)


def test_counts_are_handed_over_by_few_tasks(spark):
    assert HM._in_few_tasks(spark.range(0, 1000, 1, 100)).rdd.getNumPartitions() == 2 * spark.sparkContext.defaultParallelism


def test_training_leaves_no_shuffle_files(spark):
    """Each step adds up counts of the whole vocabulary; what all steps shuffled must not pile up on the disks."""
    disks = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", "/tmp")

    def shuffled():
        return {f: f.stat().st_size for disk in disks.split(",") for f in Path(disk).rglob("shuffle_*.data") if f.exists()}

    def left():
        return sum(size for f, size in shuffled().items() if f not in before)

    docs = spark.createDataFrame([(f"some words and number {k}",) for k in range(2000)], "text string")
    before = shuffled()
    vocabulary = HM.learn_vocabulary(docs, frequent=1000)
    coded = HM.encode(docs, F.lit(True), vocabulary, spark.sparkContext.broadcast(vocabulary.symbols))
    HM.learn_rare_words(coded, vocabulary, HM.train(coded, vocabulary))
    end = time.time() + 20
    while left() > 30_000 and time.time() < end:  # Spark removes them in the background
        time.sleep(0.2)
    assert left() <= 30_000  # the frequent words themselves; one step's counts take more


def test_symbols_match_plain_splitting():
    # the last text is deliberately no valid UTF-8, made up for the test
    texts = [b" The  cat\x0b\x0cSAT\n", None, b"", b" \t ", "É é\u00a0x a\x1cb".encode(), b"\xff the"]
    plain = [[*(t or b"").lower().split(), b" "] for t in texts]
    for known in ([b"the", b" ", b"x"], [b"cat"], []):
        codes, sizes, rare, rare_sizes = HM._symbols(pa.array(texts, pa.binary()), pa.array(known, pa.binary()))
        assert codes.tolist() == [known.index(w) if w in known else len(known) for t in plain for w in t]
        assert sizes.tolist() == [len(t) for t in plain]
        assert rare.to_pylist() == [w for t in plain for w in t if w not in known]
        assert rare_sizes.tolist() == [sum(w not in known for w in t) for t in plain]


def test_packed_symbols_are_small_and_come_back():
    codes = np.arange(HM.FREQUENT + 1)
    np.testing.assert_array_equal(HM._unpack([HM._pack(codes[:60000]), HM._pack(codes[60000:])]), codes)
    assert len(HM._pack(codes[:128])) == 128
