"""Language identification on invented languages."""

from __future__ import annotations

import random

import pytest
from corpus import SOUNDS, prose

from marketshock.llm import language

SCHEMA = "doc_id long, text string, lang string, score string"


def documents(spark, count: int, seed: int):
    rng = random.Random(seed)
    langs = [rng.choice(list(SOUNDS)) for _ in range(count)]
    return spark.createDataFrame(
        [(i, prose(lang, rng.randint(5, 80), rng), lang, "clash") for i, lang in enumerate(langs)], SCHEMA)


def test_unseen_documents_are_told_apart(spark):
    model = language.train(documents(spark, 600, 1))
    assert set(model.members) == {"germanic", "romance"}
    assert model.members["germanic"].classes == ["de", "en", "nl"]
    unseen = documents(spark, 300, 2)
    found = {r.doc_id: r for r in language.identify_languages(unseen, model).collect()}
    right = [found[r.doc_id].lang_pred == r.lang for r in unseen.collect()]
    assert len(right) == 300 and sum(right) >= 294
    assert all(0 <= r.score <= 1 for r in found.values())


def test_texts_without_letters_and_long_texts(spark):
    model = language.train(documents(spark, 200, 3))
    rows = [(1, None, None, ""), (2, "", None, ""), (3, "12 + 3 = ... \n", None, ""),
            (4, prose("fr", 50_000, random.Random(4)), None, ""), (4, "漢", "fr", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted((r.doc_id, r.lang_pred == "und") for r in language.identify_languages(docs, model).collect())
    assert found == [(1, True), (2, True), (3, True), (4, False), (4, False)]
    kept = language.keep_identified(docs, model, 0.01)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {4}


def test_unlearned_languages_and_random_letters_go(spark):
    learned = documents(spark, 600, 6).where("lang <> 'nl'")
    model = language.train(learned)
    rng = random.Random(7)
    # Random letters are made up for the test; no learned document is in nl.
    noise = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(40))
             for _ in range(50)]
    texts = [prose("nl", 40, rng) for _ in range(50)] + noise
    texts += [prose(lang, 40, rng) for lang in ("en", "de", "fr", "es") for _ in range(50)]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    kept = {r.doc_id for r in language.keep_identified(docs, model).collect()}
    assert not kept & set(range(100))
    assert len(kept) >= 194


def test_one_language_and_none(spark):
    docs = documents(spark, 60, 5)
    only = language.train(docs.where("lang = 'de'"))
    assert {r.lang_pred for r in language.identify_languages(docs, only).collect()} == {"de"}
    assert language.train(docs.where("lang is null")) is None
    assert {r.lang_pred for r in language.identify_languages(docs, None).collect()} == {"und"}
    assert language.identify_languages(docs.limit(0), only).collect() == []


@pytest.mark.parametrize("text,letters", [("½ ²", False), ("①② Ⅷ", False), ("12 _", False), ("½ a", True), ("漢", True), (None, False)])
def test_only_letters_make_a_profile(text, letters):
    assert (language.ngram_profile(text) is not None) == letters
