"""Corpus preparation: the stages that turn raw documents into training tokens.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the stage
before it kept. All but the last return the columns of ``documents``. An empty table gives
an empty one in every stage, and rows of a repeated ``doc_id`` are told apart by their texts.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketshock.llm import bpe, fertility, language, mixing, simhash
from marketshock.llm.common import read_table, tokenizer_file
from marketshock.session import checkpoint_root


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognised language and fill in the ``lang`` of the others where it is null.

    Null texts and texts without a letter go. If no document names its language, all others stay.
    """
    return language.keep_identified(docs, language.train(language.learning_rows(docs)))


def fluent_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the tokeniser-based quality rules reject, null and empty texts among them."""
    return fertility.keep_fluent(docs, tokenizer_file(fertility.VOCABULARY))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, equal texts included: that of the smallest ``doc_id``."""
    return simhash.keep_one_of_each(docs, shingle_words=4, max_distance=4)


def target_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics have their target shares of tokens.

    Null sources and languages form a group of their own.
    """
    return mixing.calibrated_sample(docs).select("doc.*")


def training_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents; ``exact`` tells whether decoding gives the text back."""
    code = bpe.coding_udf(tokenizer_file(bpe.VOCABULARY), decode=True)
    return docs.select("doc_id", "text", code("text").alias("coded")).select(
        "doc_id", F.size("coded.token_ids").cast("long").alias("n_tokens"), "coded.token_ids",
        (F.col("coded.decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("language", known_language),
    ("quality rules", fluent_text),
    ("near duplicates", one_of_each),
    ("mixing", target_mix),
    ("tokens", training_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is a new table in the shared folder."""
    docs, folder = read_table(spark, data_dir, "documents"), f"{checkpoint_root(spark)}/corpus-{uuid4().hex}"
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
