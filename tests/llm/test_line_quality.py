"""Document quality from the line field."""

from __future__ import annotations

import itertools
import random
import tracemalloc

import numpy as np
from corpus import prose

from marketshock.llm import line_quality

SCHEMA = "doc_id long, text string, score string"


def test_marginals_equal_those_of_all_labelings():
    rng = np.random.default_rng(1)
    follows = rng.normal(size=(2, 2))
    good = [rng.normal(size=n) for n in (1, 4, 6, 2)]
    found, pairs = line_quality.forward_backward(good, follows)
    expected_pairs = np.zeros((2, 2))
    for scores, marginals in zip(good, found):
        labelings = list(itertools.product((0, 1), repeat=len(scores)))
        weights = np.array([np.exp(sum(s for s, y in zip(scores, ys) if y)
                                   + sum(follows[a, b] for a, b in itertools.pairwise(ys))) for ys in labelings])
        weights /= weights.sum()
        assert np.allclose(marginals, weights @ np.array(labelings))
        for ys, w in zip(labelings, weights):
            for a, b in itertools.pairwise(ys):
                expected_pairs[a, b] += w
    assert np.allclose(pairs, expected_pairs)


def noisy(text: str, rng: random.Random) -> str:
    """Made-up junk: shouting, or symbols after each word."""
    mark = rng.choice(["!!", "&&&", "$$$ |"])
    return " ".join(w.upper() + mark for w in text.split(" "))


def corpus(spark, count: int, seed: int):
    rng = random.Random(seed)
    rows, labels = [], []
    for i in range(count):
        text = prose(rng.choice(["en", "de"]), rng.randint(30, 200), rng)
        good = rng.random() < 0.7
        rows.append((i, text if good else noisy(text, rng), "clash"))
        labels.append((i, int(good) if i % 5 else None))
    return (spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int"))


def test_unseen_documents_are_judged_right(spark):
    field = line_quality.train(*corpus(spark, 400, 1))
    docs, labels = corpus(spark, 200, 2)
    quality = {r.doc_id: r.quality for r in labels.collect()}
    found = [(quality[r.doc_id], r.score) for r in line_quality.score_documents(docs, field).collect()]
    assert all(0 <= s <= 1 for _, s in found)
    right = [(s >= line_quality.PREDICT_GOOD_FROM) == q for q, s in found if q is not None]
    assert sum(right) >= 0.97 * len(right)


def test_odd_texts(spark):
    docs, labels = corpus(spark, 100, 3)
    field = line_quality.train(docs, labels)
    odd = spark.createDataFrame([(1, None, ""), (2, "", ""), (3, "\n\n \n", ""), (4, "x" * 200_000, ""),
                                 (5, "line\n" * 5_000, ""), (5, "漢字\x1c\r", "")], SCHEMA)
    scores = {r.doc_id: r.score for r in line_quality.score_documents(odd, field).collect()}
    assert scores[1] == scores[2] and all(0 <= s <= 1 for s in scores.values())
    assert line_quality.score_documents(odd.limit(0), field).collect() == []
    assert line_quality.train(docs, labels.where("quality is null")) is None
    assert {r.score for r in line_quality.score_documents(odd, None).collect()} == {0.5}


def test_a_long_text_among_short_ones_needs_little_memory():
    rng = np.random.default_rng(4)
    field = line_quality.LineField(rng.normal(size=3 * line_quality.FEATURES + 1), np.array([[0.5, 0.0], [0.0, 0.5]]))
    lines = [200_000, *rng.integers(1, 40, 255)]
    features = [rng.random((n, line_quality.FEATURES), np.float32) for n in lines]
    lengths = [rng.integers(1, 9, n) for n in lines]
    alone = [field.scores([x], [n])[0] for x, n in zip(features, lengths)]
    tracemalloc.start()
    together = field.scores(features, lengths)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(together, alone) and peak < 300e6
