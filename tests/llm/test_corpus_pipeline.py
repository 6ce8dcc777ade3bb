"""The corpus stages one after the other."""

from __future__ import annotations

import random

import pytest
from corpus import prose

from marketshock.session import checkpoint_root

corpus_pipeline = pytest.importorskip("corpus_pipeline")


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_unnamed_languages_are_filled_in(spark):
    rng = random.Random(5)
    langs = [lang for lang in ("en", "de", "fr", "es") for _ in range(60)]
    rows = [(i, prose(lang, 40, rng), None if i % 60 == 0 else lang, None, None) for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    found = {r.doc_id: r.lang for r in kept.collect()}
    assert len(found) >= 230 and all(found[i] == langs[i] for i in found)


def test_without_named_languages_all_texts_with_letters_stay(spark):
    docs = spark.createDataFrame([(1, "words", None, "a", 5), (2, "12 ½", None, "a", 4), (3, None, None, "a", 0)], SCHEMA)
    assert [r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()] == [1]


def test_empty_table(spark, scratch_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).collect() == []


def test_stages_drop_what_they_should(spark, scratch_dir):
    rng = random.Random(4)
    langs = [lang for lang in ("en", "de", "fr", "es") for _ in range(30)]
    texts = [prose(lang, 25, rng) for lang in langs]
    texts += [texts[0]] * 5 + [None, "", "123 456", "too short", "same words all over " * 40]
    texts += [prose("nl", 25, rng) for _ in range(10)]  # no document is labelled as this language
    rows = [(i, t, langs[i] if i < 120 else None, f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, scratch_dir).collect()
    ids = {r.doc_id for r in result}
    assert 30 < len(ids) == len(result) and ids <= set(range(120))
    assert all(r.exact and r.n_tokens == len(r.token_ids) > 0 for r in result)
    assert checkpoint_root(spark)
