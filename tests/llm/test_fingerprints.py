"""Fingerprints: equality whatever the order, edits by paragraph, and likeness. All texts are made up."""

import random

import numpy as np
from pyspark.sql import functions as F

from tidepool.llm import fingerprints

LINES = [" ".join(random.Random(k).choices("the a sea ship sails north wind fish net crew dawn salt".split(), k=30)) for k in range(40)]


def prints(*texts):
    return fingerprints.vectors([None if t is None else t.encode() for t in texts])


def test_equal_only_for_the_same_paragraphs():
    shuffled = random.Random(1).sample(LINES, len(LINES))
    a, moved, repeated, changed, short = prints("\n".join(LINES), "\r\n".join(shuffled), "\n".join(LINES + LINES[:1]),
                                                "\n".join(LINES).replace("sea", "see", 1), "\n".join(LINES[:-1]))
    assert (a == moved).all()
    for other in (repeated, changed, short):
        assert (a[:fingerprints.EXACT] != other[:fingerprints.EXACT]).all()
    assert len({row.tobytes() for row in prints("a", "b", "a b", "a\nb", "a a", "A", "a\na")}) == 7


def test_paragraphs_are_added_and_removed():
    whole, part, rest, none, blank = prints("\n".join(LINES), "\n".join(LINES[:13]), "\n".join(LINES[13:]), None, " \n\t\n")
    assert (part + rest == whole).all() and (whole - rest == part).all()
    assert not none.any() and not blank.any()


def test_likeness_follows_the_shared_share():
    rows = prints(*["\n".join(LINES[k:k + 20]) for k in (0, 5, 10, 20)])
    got = fingerprints.likeness_of(np.repeat(rows[:1], 4, axis=0), rows)
    assert got[0] == 1 and np.abs(got - [1, 15 / 25, 10 / 30, 0]).max() < 0.17


def test_columns(spark):
    texts = [None, "", "one", "one\ntwo", "two\none", "word " * 50_000, "one\ntwo"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").withColumn("print", fingerprints.fingerprint(F.col("text")))
    cut = fingerprints.edited(F.col("print"), F.lit("two"), F.lit(None).cast("string"))
    got = rows.select("id", "print", cut.alias("cut"), fingerprints.likeness(F.col("print"), F.col("print")).alias("same")).collect()
    assert [bytes(r["print"]) for r in got] == [row.tobytes() for row in prints(*texts)]
    assert got[3]["cut"] == got[2]["print"] and got[3]["print"] == got[4]["print"] == got[6]["print"]
    both = rows.select(fingerprints.before_and_after(F.col("text"), F.lit("two"), F.lit(""), F.lit("one\ntwo")).alias("b")).select("b.*").collect()
    assert [(r["before"], r["after"]) for r in both] == [(r["print"], r["cut"]) for r in got]
    assert [r["near_other"] for r in both[3:5]] == [1, 1] and both[0]["near_other"] == 0
    assert all(r["same"] == 1 for r in got) and rows.where("false").collect() == []
