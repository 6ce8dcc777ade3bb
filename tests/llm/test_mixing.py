"""Raking and sampling to target shares."""

from __future__ import annotations

import random

import numpy as np
from corpus import prose

from marketshock.llm import mixing

SCHEMA = "doc_id long, text string, lang string, source string, topic string, probability string"


def test_raking_meets_all_targets():
    rng = np.random.default_rng(2)
    cells = np.array([(a, b, c) for a in range(5) for b in range(4) for c in range(3)])
    tokens = rng.uniform(50, 1000, len(cells))
    targets = mixing.smoothed_targets(cells, tokens, 0.7)
    total = 0.3 * tokens.sum()
    taken = mixing.rake(cells, tokens, targets, total)
    for codes, shares in zip(cells.T, targets):
        assert np.allclose(np.bincount(codes, taken) / total, shares, rtol=1e-6)
    assert (taken <= tokens).all()


def test_no_cell_gives_more_than_it_has():
    cells, tokens = np.array([[0], [1]]), np.array([10.0, 990.0])
    taken = mixing.rake(cells, tokens, [np.array([0.5, 0.5])], 500)
    assert taken.tolist() == [10, 250]


def test_sample_moves_towards_the_targets(spark):
    rng = random.Random(8)
    rows = []
    for i in range(3000):
        lang = rng.choice(["en"] * 6 + ["de", "fr"])
        rows.append((i, prose(lang, 40, rng), lang, "hot" if i % 3 else f"s{i % 4}", "clash", "clash"))
    drawn = mixing.calibrated_sample(spark.createDataFrame(rows, SCHEMA), keep_share=0.5, power=0.5)
    found = drawn.select("doc.*", "n_tokens").toPandas()
    assert list(found.columns) == ["doc_id", "text", "lang", "source", "topic", "probability", "n_tokens"]
    shares = np.array([np.mean([r[2] == lang for r in rows]) for lang in ("de", "en", "fr")]) ** 0.5
    got = found.groupby("lang").n_tokens.sum() / found.n_tokens.sum()
    assert np.allclose(got, shares / shares.sum(), atol=0.04)
    assert found.doc_id.is_unique and abs(len(found) / 3000 - 0.5) < 0.05


def test_odd_rows(spark):
    rows = [(1, None, None, None, None, None), (2, "", "en", None, None, None), (2, "a b", None, "s", None, None),
            (3, "word " * 40_000, "en", "s", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert mixing.calibrated_sample(docs, keep_share=1.0, power=1.0).count() == 4
    assert mixing.calibrated_sample(docs.limit(0)).collect() == []


def test_wanted_shares_are_reached(spark):
    rng = random.Random(9)
    rows = [(i, prose(lang := rng.choice(["en", "en", "de"]), 20, rng), lang, rng.choice("abc"), None, None)
            for i in range(12_000)]
    wanted = {"source": {"a": 0.6}, "lang": {"de": 0.5}}
    drawn = mixing.calibrated_sample(spark.createDataFrame(rows, SCHEMA), keep_share=0.4, power=1.0, wanted=wanted)
    found = drawn.select("doc.source", "doc.lang", "n_tokens").toPandas()
    total = found.n_tokens.sum()
    # Drawing adds chance to the calibrated shares: its standard error is below 0.01 here.
    assert abs(found[found.source == "a"].n_tokens.sum() / total - 0.6) < 0.03
    assert abs(found[found.lang == "de"].n_tokens.sum() / total - 0.5) < 0.03


def test_wanted_shares_leave_the_rest_in_proportion():
    shares = mixing.with_wanted(np.array([0.2, 0.2, 0.6]), {0: 0.5})
    assert np.allclose(shares, [0.5, 0.125, 0.375])
