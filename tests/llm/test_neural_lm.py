"""The log-bilinear language model: normalisation, word counts and held-out gain."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from corpus import prose

from marketshock.llm import neural_lm
from marketshock.llm.common import bounded_sample

SCHEMA = "doc_id long, text string, score string, row string"


@pytest.fixture(scope="module")
def scored(spark):
    rng = random.Random(3)
    texts = [prose(rng.choice(["en", "de", "fr"]), rng.randint(20, 200), rng) for _ in range(400)]
    texts += [None, "", " \n", "unseen words only", "The THE the", texts[0]]
    docs = spark.createDataFrame([(min(i, 404), t, None, "clash") for i, t in enumerate(texts)], SCHEMA)
    learned = docs.where("doc_id < 300")
    counts = neural_lm.count_words(learned)
    common, neural_lm.COMMON_WORDS = neural_lm.COMMON_WORDS, 600  # so that some counts are joined
    model = neural_lm.fit_corpus_model(learned, counts)
    neural_lm.COMMON_WORDS = common
    return texts, model, neural_lm.score_documents(docs, counts, model).collect()


def test_counts_and_base_scores(scored):
    texts, model, rows = scored
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    counts = Counter(w for ws in tokens[:300] for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    assert 300 < len(model.words) <= 600 < distinct and (model.tokens, model.distinct) == (total, distinct)
    expected = sorted((min(i, 404), len(ws), sum(w in counts for w in ws), round(sum(
        math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in ws), 6)) for i, ws in enumerate(tokens))
    assert sorted((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in rows) == expected


def test_unseen_texts_score_higher_than_by_frequency(scored):
    _, _, rows = scored
    unseen = [r for r in rows if 300 <= r.doc_id < 400]
    assert sum(r.score for r in unseen) > 0.95 * sum(r.base_score for r in unseen)
    assert all(r.score < 0 for r in rows)


def test_probabilities_add_up_to_one(scored):
    _, model, _ = scored
    normalisers = model.network.normalisers()
    for before in ([], [3], [5, 500], [neural_lm.END + 1, 0]):
        chances = [math.exp(model.network.log_probabilities(np.array([*before, k]), normalisers)[-1])
                   for k in range(neural_lm.CLASSES)]
        assert sum(chances) == pytest.approx(1, abs=1e-4)


def test_every_document_teaches(spark):
    rng = random.Random(5)
    ids = spark.range(6000).withColumnRenamed("id", "doc_id")
    sample = {r.doc_id for r in bounded_sample(ids, "doc_id", 3000).collect()}
    # Only documents outside a sample of 3,000 have their words in a fixed order.
    ordered = "a b c d e f g h i j".split()
    rows = [(i, " ".join(rng.choices(ordered, k=20) if i in sample else ordered * 2), None, None) for i in range(6000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = neural_lm.fit_corpus_model(docs, neural_lm.count_words(docs))
    a, b, c = (model.classes()[w] for w in (b"a", b"b", b"c"))
    chances = model.network.log_probabilities(np.array([a, b, c]), model.network.normalisers())
    assert math.exp(chances[2]) > 0.3


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", None, None)], SCHEMA)
    counts = neural_lm.count_words(docs.limit(0))
    model = neural_lm.fit_corpus_model(docs.limit(0), counts)
    row = neural_lm.score_documents(docs, counts, model).first()
    assert (row.n_tokens, row.n_known, round(row.base_score, 9)) == (3, 0, 0)
    assert neural_lm.score_documents(docs.limit(0), counts, model).collect() == []


@pytest.mark.parametrize("held", [1 << 20, 3])
def test_windows_are_counted_by_one_python_process_a_task(spark, monkeypatch, held):
    monkeypatch.setattr(neural_lm, "COUNTED_WINDOWS", held)  # small: counts are passed on early
    texts, own, end = ["a b a b", "A b", None, "rare"], {b"a": 0, b"b": 1}, neural_lm.END
    windows = neural_lm.count_windows(spark.createDataFrame([(t,) for t in texts], "text string"), own)
    expected = Counter()
    for text in texts:
        ids = [end, end, *({"a": 0, "b": 1}.get(w, neural_lm.shared_class(w.encode())) for w in (text or "").lower().split()), end]
        expected.update(zip(ids, ids[1:], ids[2:]))
    size = neural_lm.CLASSES
    assert {(r.window // size ** 2, r.window // size % size, r.window % size): r.n for r in windows.collect()} == expected
    assert "EvalPython" not in windows._jdf.queryExecution().executedPlan().toString()
