"""Collocations against plain counting over small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidepool.llm import collocations

COLUMNS = "doc_id long, text string, lang string, a string, rank string, phrase string"


def counted(rows, longest, least, top):
    """The definition, word by word: every phrase, every longer phrase, every cut."""
    f, n = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                f[lang].update(" ".join(words[k:k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, counts in f.items():
        frequent = {p: a for p, a in counts.items() if a >= least and " " in p}
        ranked = []
        for phrase, a in frequent.items():
            if any(f" {phrase} " in f" {longer} " and b >= a for longer, b in frequent.items() if longer != phrase):
                continue
            words = phrase.split(" ")
            cuts = [(1000 * a * n[lang] // (l * r), k, l, r) for k in range(1, len(words))
                    for l, r in [(counts[" ".join(words[:k])], counts[" ".join(words[k:])])]]
            score, _, l, r = min(cuts)
            ranked.append((-score, -a, phrase.encode(), l, r))
        out += [(lang, k + 1, p.decode(), -a, l, r, n[lang], -s) for k, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


@pytest.mark.parametrize("seed", range(2))
def test_equals_plain_counting(spark, seed):
    rng = random.Random(seed)
    words = ["New", "york", "city", "the", "É", "of", "b" * 300, "a"]
    passage = " ".join(rng.choices(words, k=200))
    texts = [rng.choice(["", "x. ", "\t"]) + "".join(rng.choice(words) + rng.choice([" "] * 9 + ["  ", "\t", ", ", "\n", "!"])
                                                     for _ in range(rng.randrange(60))) for _ in range(60)]
    texts += [None, "", " \n", "..", "a " * 3000, "the of " * 500] + [passage] * 9 + [passage[40:]] * 3
    rows = [(k, t, rng.choice(["en", None]), None, None, None) for k, t in enumerate(texts)]
    rows += rows[-5:]
    docs = spark.createDataFrame(rows, COLUMNS)
    got = collocations.collocations(docs, longest=4, least=6, top=40, chunk_words=8).collect()
    assert sorted(map(tuple, got)) == counted(rows, 4, 6, 40)


def test_chunks_repeat_with_the_passage_and_count_words_once():
    passage = b" ".join(b"w%d" % k for k in range(400))
    texts = [b"one " + passage, b"another start, " + passage, None, b""]
    found = list(collocations.parse(texts, 5, 16))
    chunks = [Counter(c for t, c, _ in found if t == k) for k in range(2)]
    assert sum((chunks[0] & chunks[1]).values()) >= len(chunks[0]) - 2 > 5
    assert [sum(own for t, _, own in found if t == k) for k in range(4)] == [401, 402, 0, 0]


def test_phrases_travel_by_text_or_by_a_short_code():
    chunks = [b"the old town hall of the old town", b"the old town"]
    named, coded = collocations.count_phrases(["en", "en"], chunks, np.array([8, 3]), np.array([1, 5]), 1, np.full(8, 255, np.uint8), 5)
    assert dict(zip(named[1], named[2].tolist())) == {b"the": 7, b"old": 7, b"town": 7, b"hall": 1, b"of": 1} and named[3] is None
    assert coded[:2] == (None, None) and sorted(coded[2].tolist()) == [1, 1, 1, 7, 7]
    assert 0 <= coded[3].min() and coded[3].max() < 1 << 40


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], COLUMNS)).collect() == []
