"""Main texts of made-up pages: deep and table layouts, damaged markup, and exact marginals."""

import itertools
import math
import random
import time
from collections import Counter

import pytest

from tidepool.llm import html_extract as H
from tidepool.llm import labelled_pages, queries

STORY = "The council met on Tuesday and voted for the new bridge over the river."
LINKS = "<ul><li><a href=a>Home</a></li><li><a href=b>News</a></li><li><a href=c>Contact</a></li></ul>"


@pytest.fixture(scope="module")
def model():
    counts = Counter()
    for page in labelled_pages.labelled_pages():
        H.count_factors(page, counts)
    return H.factors({" ".join(map(str, k)): n for k, n in counts.items()})


@pytest.mark.parametrize("wrapper", ["div", "section", "center"])
def test_plain_wrappers_change_nothing(model, wrapper):
    for depth in range(21):
        for beside in ("", LINKS):
            page = f"<{wrapper}>" * depth + beside + f"<p>{STORY}</p><p>It opens soon.</p>" + f"</{wrapper}>" * depth
            assert H.main_text(f"<body>{page}</body>", model) == f"{STORY} It opens soon."
    table = f"<table><tr><td><a href=a>Home</a><br><a href=b>News</a></td><td><p>{STORY}</p></td></tr></table>"
    assert H.main_text(table, model) == STORY


def test_damaged_and_inline_markup(model):
    assert H.main_text(f"<p data-x=it's>{STORY}</p>", model) == STORY
    assert H.main_text(f'<p class="x>{STORY}</p><p title="1 > 0">So "it" is</p>', model) == f'{STORY} So "it" is'
    assert H.main_text(f"<p>{STORY} Wo<b class=q>r</b>d<span class=ad>Buy now</span> <a class=link href=x>and</a> more</p>", model) == (
        f"{STORY} Word and more")


@pytest.mark.parametrize("part", ["<p x=\"a ' ", "<p x='", "<a ", "<!", "<title>", '<p x="a>b', "<b></i>", "<div></p></i>"])
def test_long_damaged_pages_take_time_in_proportion(model, part):
    times = []
    for size in (50_000, 400_000):
        began = time.process_time()
        H.main_text(part * (size // len(part)), model)
        times.append(time.process_time() - began)
    assert times[1] < 25 * max(times[0], 0.02)


def test_marginals_equal_enumeration(model):
    rng = random.Random(6)
    for _ in range(40):
        page, open_tags = "", []
        for _ in range(6):
            if open_tags and rng.random() < 0.4:
                page += f"</{open_tags.pop()}>"
            tag = rng.choice(["div", "ul", "section", "h2"])
            page += f"<{tag}{rng.choice(['', ' class=menu', ' class=post'])}>" + rng.choice(["", "some text", "<a href=x>link</a>"])
            open_tags.append(tag)
        elements, _ = H.parse(page)
        head = H.heads(elements, model)
        free = [k for k in range(1, len(elements)) if head[k] == k]
        weights = Counter()
        for states in itertools.product((0, 1), repeat=len(free)):
            state = {0: 1} | dict(zip(free, states))
            weight = sum(model[f"move {state[head[elements[k].parent]]} {state[k]}"]
                         + state[k] * sum(model.get(f, 0) for f in H.features(elements[k])) for k in free)
            for k in free:
                weights[k, state[k]] += math.exp(weight)
        odds = H.content_odds(elements, model)
        for k in free:
            assert abs(odds[k] - math.log(weights[k, 1] / weights[k, 0])) < 1e-6


def test_job_returns_every_page_once(spark, odd_dir):
    got = queries.page_texts(spark, odd_dir)
    rows = got.collect()
    assert len(rows) == spark.read.parquet(f"{odd_dir}/pages.parquet").count()
    assert all(r["n_chars"] == len(r["text"]) for r in rows) and sum(r["n_chars"] > 0 for r in rows) > len(rows) / 2
    clashing = spark.createDataFrame([(1, f"<p>{STORY}", "x", 5)] * 2, "page_id int, html string, TEXT string, n_chars long")
    assert [r["text"] for r in H.extract(clashing, H.factors({})).collect()] == [STORY] * 2
    assert H.extract(clashing.where("false"), H.factors({})).collect() == []
