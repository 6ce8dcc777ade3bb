"""Sampling of documents so that their tokens meet target shares of sources, languages and topics.

Iterative proportional fitting rakes the token counts of all combinations to the
targets of one dimension after the other until all of them hold. The fitted count
of a combination over its actual one is the probability of keeping its documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketshock.llm.common import bounded_sample, read_table
from marketshock.session import materialize

DIMENSIONS = ("source", "lang", "topic")
WORD_BUCKETS = 1024


def word_counts(text: str | None) -> np.ndarray:
    """How many words of a text fall into each hash bucket."""
    hashes = [zlib.crc32(word) for word in (text or "").encode().lower().split()]
    return np.bincount(np.array(hashes, np.int64) % WORD_BUCKETS, minlength=WORD_BUCKETS)


@dataclass
class TopicModel:
    """Centres of word profiles; ``rarity`` weighs words by how few documents have them."""

    rarity: np.ndarray
    centres: np.ndarray

    def profiles(self, counts: np.ndarray) -> np.ndarray:
        found = np.sqrt(counts) * self.rarity
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)

    def assign(self, counts: np.ndarray) -> np.ndarray:
        return (self.profiles(counts) @ self.centres.T).argmax(axis=1)


def counted_words(docs: DataFrame) -> DataFrame:
    """``(doc_id, counts)``: word counts of each text as 16-bit numbers."""

    @F.arrow_udf("binary")
    def counts(texts: pa.Array) -> pa.Array:
        return pa.array([np.minimum(word_counts(t.as_py()), 0xFFFF).astype("<u2").tobytes() for t in texts], pa.binary())

    return docs.select("doc_id", counts("text").alias("counts"))


def unpacked_counts(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, WORD_BUCKETS).astype(np.float32)


def _sum_over_documents(counted: DataFrame, part, size: int) -> np.ndarray:
    """Add up what ``part`` makes of the word counts of all documents; each task sends one sum."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for start in range(0, len(batch), 2048):
                total += part(unpacked_counts(batch.column(0)[start:start + 2048])).ravel()
        yield pa.record_batch({"cell": np.arange(size), "part": total})

    out = np.zeros(size)
    for cell, value in (counted.select("counts").mapInArrow(task, "cell long, part double").groupBy("cell")
                        .agg(F.sum("part")).collect()):
        out[cell] = value
    return out


def fit_topics(counted: DataFrame, topics: int = 8, steps: int = 6, start_rows: int = 3000) -> TopicModel:
    """Group documents by their words with spherical k-means over all of them.

    ``counted`` comes from ``counted_words``. The first centres are profiles far from each other, taken
    from about ``start_rows`` documents; every step then moves them to the middle of all their documents.
    """
    having = _sum_over_documents(counted, lambda counts: (counts > 0).sum(axis=0), WORD_BUCKETS)
    rarity = np.log((1 + counted.count()) / (1 + having)).astype(np.float32)
    rows = unpacked_counts(pa.array(sorted(
        bounded_sample(counted, "doc_id", start_rows).select("counts").toArrow()["counts"].to_pylist()), pa.binary()))
    model = TopicModel(rarity, np.zeros((1, WORD_BUCKETS), np.float32))
    x = model.profiles(rows[rows.any(axis=1)])
    if not len(x):
        return model
    model.centres = x[:1]
    while len(model.centres) < min(topics, len(x)):
        model.centres = np.vstack([model.centres, x[(x @ model.centres.T).max(axis=1).argmin()]])

    def members(counts: np.ndarray) -> np.ndarray:
        profiles = model.profiles(counts)
        return np.eye(len(model.centres), dtype=np.float32)[(profiles @ model.centres.T).argmax(axis=1)].T @ profiles

    for _ in range(steps):
        sums = _sum_over_documents(counted, members, model.centres.size).reshape(model.centres.shape)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        model.centres = np.where(norms > 0, sums / np.maximum(norms, 1e-12), model.centres).astype(np.float32)
    return model


def topic_udf(model: TopicModel):
    """A function of a text column: its topic (-1 without words), and its words plus one for the end."""
    kind = pa.struct([("topic", pa.int32()), ("n_tokens", pa.int64())])

    @F.arrow_udf("topic int, n_tokens long")
    def describe(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            for start in range(0, len(batch), 256):
                counts = np.array([word_counts(t.as_py()) for t in batch[start:start + 256]])
                words = counts.sum(axis=1)
                topics = np.where(words > 0, model.assign(counts), -1)
                yield pa.array([{"topic": t, "n_tokens": n + 1} for t, n in zip(topics.tolist(), words.tolist())],
                               kind)

    return describe


def with_wanted(shares: np.ndarray, wanted: Mapping[int, float]) -> np.ndarray:
    """Target shares where those in ``wanted`` are fixed; the other categories divide the rest as in ``shares``."""
    given = np.zeros(len(shares))
    given[list(wanted)] = list(wanted.values())
    others = np.where(np.isin(np.arange(len(shares)), list(wanted)), 0.0, shares)
    total = given + others * max(1 - given.sum(), 0.0) / max(others.sum(), 1e-300)
    return total / max(total.sum(), 1e-300)


def smoothed_targets(cells: np.ndarray, tokens: np.ndarray, power: float,
                     wanted: Sequence[Mapping[int, float]] = ({}, {}, {})) -> list[np.ndarray]:
    """Target shares of sources, languages and topics: the present ones raised to ``power``.

    A power below 1 lifts small categories. Topics are made of words and so mostly lie
    within one language; theirs are smoothed within each language and weighed by its
    target, as the two could not be met together otherwise. ``wanted`` fixes shares of single
    categories.
    """
    def smoothed(shares: np.ndarray) -> np.ndarray:
        raised = shares ** power
        return raised / np.maximum(raised.sum(axis=-1, keepdims=True), 1e-300)

    source, lang, topic = cells.T
    joint = np.zeros((lang.max() + 1, topic.max() + 1))
    np.add.at(joint, (lang, topic), tokens / tokens.sum())
    languages = with_wanted(smoothed(joint.sum(axis=1)), wanted[1])
    within = smoothed(joint / joint.sum(axis=1, keepdims=True))
    sources = with_wanted(smoothed(np.bincount(source, tokens) / tokens.sum()), wanted[0])
    return [sources, languages, with_wanted(languages @ within, wanted[2])]


def rake(cells: np.ndarray, tokens: np.ndarray, targets: list[np.ndarray], total: float,
         steps: int = 1000) -> np.ndarray:
    """Tokens to take from each cell so that all dimensions meet their targets.

    ``cells`` has a category number per dimension. No cell gives more than it has;
    where the targets ask for that, the result comes as near to them as it can.
    """
    taken = tokens * (total / tokens.sum())
    for _ in range(steps):
        before = taken
        for codes, shares in zip(cells.T, targets):
            sums = np.bincount(codes, taken, len(shares))
            taken = np.minimum(tokens, taken * (shares * total / np.maximum(sums, 1e-300))[codes])
        if np.abs(taken - before).max() <= 1e-9 * total:
            break
    return taken


def calibrated_sample(docs: DataFrame, keep_share: float = 0.6, power: float = 0.8, seed: int = 17,
                      wanted: Mapping[str, Mapping] | None = None) -> DataFrame:
    """Documents drawn with calibrated probabilities: ``(doc, topic, n_tokens, probability)``.

    ``doc`` is a struct of all columns of ``docs``, unchanged. About ``keep_share`` of all
    tokens stay. ``wanted`` may fix shares of tokens, as in ``{"source": {"web": 0.5}, "lang": {"en": 0.7}}``;
    topics are known by their numbers. All other targets are the present shares raised to ``power``. A null or
    empty text counts as one token, its end, and has topic -1. An empty table gives an empty result. A null source or language is a category of its own. Whether a document
    is drawn depends on its id alone, so a repeated run draws the same ones. The driver
    holds one row for each combination of source, language and topic, never documents.
    """
    # Spark would repeat a function that it takes for deterministic in the join's null filter.
    describe = topic_udf(fit_topics(materialize(counted_words(docs)))).asNondeterministic()
    described = (docs.select(F.struct("*").alias("doc"), describe("text").alias("about"))
                 .select("doc", "about.topic", "about.n_tokens",
                         *[F.coalesce(f"doc.{c}", F.lit("")).alias(f"cell_{c}") for c in DIMENSIONS[:2]]))
    keys = ["cell_source", "cell_lang", "topic"]
    table = described.groupBy(*keys).agg(F.sum("n_tokens").alias("tokens")).toPandas().sort_values(keys)
    if len(table):
        cells = np.stack([np.unique(table[k], return_inverse=True)[1] for k in keys], axis=1)
        tokens = table.tokens.to_numpy(float)
        asked = [(wanted or {}).get(name, {}) for name in DIMENSIONS]
        fixed = [{code: shares[name] for code, name in enumerate(np.unique(table[key]).tolist()) if name in shares}
                 for key, shares in zip(keys, asked)]
        targets = smoothed_targets(cells, tokens, power, fixed)
        table["probability"] = rake(cells, tokens, targets, keep_share * tokens.sum()) / tokens
    else:
        table["probability"] = table.tokens.astype(float)
    rates = docs.sparkSession.createDataFrame(pa.table({
        "cell_source": pa.array(table.cell_source, pa.string()), "cell_lang": pa.array(table.cell_lang, pa.string()),
        "topic": pa.array(table.topic, pa.int32()), "probability": pa.array(table.probability, pa.float64())}))
    drawn = F.pmod(F.xxhash64(F.lit(seed), F.col("doc.doc_id")), F.lit(1 << 30)) / float(1 << 30)
    return (described.join(rates, keys).where(drawn < F.col("probability"))
            .select("doc", "topic", "n_tokens", "probability"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drawn part of the ``documents`` table with the combination and probability of each document."""
    drawn = calibrated_sample(read_table(spark, data_dir, "documents"))
    return drawn.select("doc.doc_id", "doc.source", "doc.lang", "topic", "n_tokens", "probability")
