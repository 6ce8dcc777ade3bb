"""The jobs over a folder of tables: columns, rows, and which documents are held out."""

from __future__ import annotations

import os
import zlib

import pytest

from marketshock.llm import fertility, language, line_quality, mixing, neural_lm, sharding, simhash, top_k

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")

EXPECTED = {
    fertility.document_quality_rules: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    simhash.simhash_classes: "doc_id fingerprint component_id",
    language.document_languages: "doc_id held_out lang_pred score",
    neural_lm.document_scores: "doc_id held_out n_tokens n_known train_tokens base_score score",
    sharding.document_shards: "doc_id size text_crc32 law shard slot grown_shard",
    line_quality.document_quality: "doc_id held_out score predicted",
}
HELD_OUT = {language.document_languages: (5, 0), neural_lm.document_scores: (5, 1), line_quality.document_quality: (4, 2)}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_every_document_has_a_row(spark, odd, job):
    columns = EXPECTED[job].split()
    result = job(spark, odd)
    assert result.columns[:len(columns)] == columns
    rows = result.collect()
    ids = sorted(r.doc_id for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id").collect())
    assert sorted(r.doc_id for r in rows) == ids
    if job in HELD_OUT:
        parts, rest = HELD_OUT[job]
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == rest) for r in rows)
    if job is simhash.simhash_classes:
        assert all(len(r.fingerprint) == 16 and int(r.fingerprint, 16) >= 0 and r.component_id <= r.doc_id for r in rows)


def test_drawn_documents_come_from_the_table(spark, odd):
    drawn = mixing.mixed_documents(spark, odd)
    documents = spark.read.parquet(f"{odd}/documents.parquet")
    assert 0 < drawn.count() < documents.count()
    assert drawn.join(documents, ["doc_id"], "left_anti").count() == 0


def test_every_fiftieth_vector_is_a_query(spark, odd):
    found = top_k.nearest_embeddings(spark, odd)
    usable = top_k.whole_components(spark.read.parquet(f"{odd}/embeddings.parquet"))
    assert found.select("query_id").distinct().count() == usable.where("vec_id % 50 = 0").select("vec_id").distinct().count()
