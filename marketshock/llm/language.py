"""Language identification in two steps: the language family, then the language within it.

Both steps use linear support vector machines trained for every pair of classes
on hashed character n-grams. Close relatives are told apart only by machines that
saw nothing but their own family. As these machines must always choose, the text's
n-grams are then held against those of the chosen language: a text that lies farther
off than the language's own documents is in none of the learned languages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketshock.llm.common import key_bucket, read_table

#: Families of ISO 639-1 codes; a code that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no nb nn sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indic": "bn gu hi mr ne pa si ur",
    "turkic": "az kk ky tr tt uz",
    "uralic": "et fi hu",
    "semitic": "am ar he mt",
    "austronesian": "id jv ms tl",
}
FEATURES = 2048
UNDETERMINED = "und"
_LETTERS = re.compile(r"[^\W\d_]+")
#: Interquartile ranges beyond the upper quartile of its own documents at which a language ends.
REACH = 4.0
_BLOCK = 256


def family(lang: str) -> str:
    return next((name for name, codes in FAMILIES.items() if lang in codes.split()), lang)


def ngram_profile(text: str | None) -> np.ndarray | None:
    """Unit vector of hashed one- to three-character grams of the letters; None without letters."""
    words = _LETTERS.findall((text or "").lower())
    if not any(letter.isalpha() for word in words for letter in word):  # fractions and Roman numerals are no letters
        return None
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), "<u4")
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
    triples = pairs[:-1] * np.uint32(0x85EBCA6B) + codes[2:]
    grams = np.concatenate([g * np.uint32(0xC2B2AE35) >> np.uint32(21) for g in (codes, pairs, triples)])
    counts = np.bincount(grams, minlength=FEATURES)
    return np.sqrt(counts / len(grams)).astype(np.float32)


def fit_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 200) -> np.ndarray:
    """Weights (bias last) of a linear SVM for labels -1 and 1: squared hinge, accelerated descent."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(1, steps + 1):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - (penalty * ahead - 2 * (share * y * slack) @ x) / (4 + penalty)
        ahead, w = new + (step - 1) / (step + 2) * (new - w), new
    return w


@dataclass
class PairwiseSvms:
    """One linear machine for each pair of classes."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> PairwiseSvms:
        classes = sorted(set(labels))
        weights = []
        for a, b in combinations(classes, 2):
            rows = (labels == a) | (labels == b)
            weights.append(fit_svm(x[rows], np.where(labels[rows] == a, 1, -1).astype(np.float32)))
        return cls(classes, np.array(weights, np.float32).reshape(len(weights), x.shape[1] + 1))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the class that wins most pairs, and its least certain win as a probability."""
        count = len(self.classes)
        wins = np.full((len(x), count, count), 1.0)
        margins = x @ self.weights[:, :-1].T + self.weights[:, -1]
        for k, (a, b) in enumerate(combinations(range(count), 2)):
            wins[:, a, b] = 1 / (1 + np.exp(-4 * margins[:, k]))
            wins[:, b, a] = 1 - wins[:, a, b]
        best = ((wins > 0.5).sum(axis=2) + wins.mean(axis=2)).argmax(axis=1)
        return best, wins[np.arange(len(x)), best].min(axis=1)


def surprise(x: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Mean negative log of the n-gram ``shares`` of a language over the n-grams of each text."""
    return -(x ** 2 * np.log(shares + 1e-5)).sum(axis=1)


def evidence(x: np.ndarray) -> np.ndarray:
    """Root of a text's length in n-grams, told by its rarest one; chance moves short texts farther."""
    return np.sqrt(np.minimum(1 / np.where(x > 0, x ** 2, 1).min(axis=1), 1000))


@dataclass
class Centre:
    """N-gram shares of a language, the usual surprise of its documents, and how far they stray."""

    shares: np.ndarray
    usual: float
    limit: float

    @classmethod
    def fit(cls, x: np.ndarray) -> Centre:
        """Each document is measured against all others, so none takes part in its own centre."""
        total = (x ** 2).sum(axis=0, dtype=np.float64)
        found = np.concatenate([surprise(x[i:i + _BLOCK], np.maximum(total - x[i:i + _BLOCK] ** 2, 0) / max(1, len(x) - 1))
                                for i in range(0, len(x), _BLOCK)])
        usual = float(np.median(found))
        low, high = np.quantile((found - usual) * evidence(x), [0.25, 0.75])
        return cls(total / len(x), usual, float(high + REACH * (high - low)))

    def near(self, x: np.ndarray) -> np.ndarray:
        return (surprise(x, self.shares) - self.usual) * evidence(x) <= self.limit


@dataclass
class LanguageModel:
    families: PairwiseSvms
    members: dict[str, PairwiseSvms]
    centres: dict[str, Centre]

    @classmethod
    def fit(cls, x: np.ndarray, langs: np.ndarray) -> LanguageModel:
        groups = np.array([family(lang) for lang in langs], object)
        return cls(PairwiseSvms.fit(x, groups),
                   {g: PairwiseSvms.fit(x[groups == g], langs[groups == g]) for g in set(groups)},
                   {lang: Centre.fit(x[langs == lang]) for lang in set(langs)})

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        best, score = self.families.predict(x)
        langs = np.empty(len(x), object)
        for k, name in enumerate(self.families.classes):
            rows = np.flatnonzero(best == k)
            if len(rows):
                within, sure = self.members[name].predict(x[rows])
                langs[rows] = np.array(self.members[name].classes, object)[within]
                score[rows] *= sure
        return langs, score

    def known(self, x: np.ndarray, langs: np.ndarray) -> np.ndarray:
        """Whether each text is as near to its chosen language as that language's own documents."""
        found = np.zeros(len(x), bool)
        for lang in set(langs):
            found[langs == lang] = self.centres[lang].near(x[langs == lang])
        return found


def train(docs: DataFrame, train_rows: int = 6000) -> LanguageModel | None:
    """Fit the model on about ``train_rows`` labelled documents, as many of each language.

    Rows whose language is null or whose text has no letter teach nothing; None if
    no others exist. Only n-gram profiles reach the driver, never texts.
    """
    labelled = docs.where("lang is not null")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    each = train_rows / len(counts)
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    limits = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, each / n)])

    @F.arrow_udf("binary")
    def profile(texts: pa.Array) -> pa.Array:
        found = (ngram_profile(t.as_py()) for t in texts)
        return pa.array([None if p is None else p.tobytes() for p in found], pa.binary())

    sample = (labelled.where(share < limits[F.col("lang")])
              .select("lang", profile("text").alias("profile")).toArrow().drop_null().sort_by(
                  [("lang", "ascending"), ("profile", "ascending")]))
    if not sample.num_rows:
        return None
    x = np.frombuffer(b"".join(sample["profile"].to_pylist()), np.float32).reshape(-1, FEATURES)
    return LanguageModel.fit(x, np.array(sample["lang"].to_pylist(), object))


def language_udf(model: LanguageModel | None):
    """A function of a text column that returns a struct of ``lang_pred``, ``score`` and ``known``.

    ``score`` tells how sure the choice among the learned languages is, ``known`` whether
    the text is in one of them at all. Texts that are null or have no letter are ``und``
    with score 0; so is every text if there is no model.
    """
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("known", pa.bool_())])

    @F.arrow_udf("lang_pred string, score double, known boolean")
    def identify(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [{"lang_pred": UNDETERMINED, "score": 0.0, "known": False}] * len(batch)
            for start in range(0, len(batch) if model else 0, _BLOCK):
                profiles = [ngram_profile(t.as_py()) for t in batch[start:start + _BLOCK]]
                rows = [i for i, p in enumerate(profiles) if p is not None]
                if rows:
                    x = np.array([profiles[i] for i in rows])
                    langs, scores = model.predict(x)
                    for i, lang, score, known in zip(rows, langs, scores.tolist(), model.known(x, langs).tolist()):
                        found[start + i] = {"lang_pred": lang, "score": score, "known": known}
            yield pa.array(found, kind)

    return identify


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every document, from its text alone."""
    return (docs.select("doc_id", language_udf(model)("text").alias("found"))
            .select("doc_id", "found.lang_pred", "found.score"))


def keep_identified(docs: DataFrame, model: LanguageModel | None, min_score: float = 0.2) -> DataFrame:
    """Documents written in a known language, with a null ``lang`` replaced by the language found.

    All other columns stay as they were. Texts that are null or have no letter go. Without a
    model nothing is known of any language, so every text with a letter stays.
    """
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Spark may repeat a function that it takes for deterministic in the filter and in the result.
    found = language_udf(model).asNondeterministic()("text")
    kept = (docs.select(F.struct("*").alias("doc"), found.alias("found"))
            .where(F.col("found.known") & (F.col("found.score") >= min_score)))
    return kept.select(*[F.coalesce("doc.lang", "found.lang_pred").alias(c) if c == "lang" else F.col("doc")[c].alias(c)
                         for c in docs.columns])


def learning_rows(docs: DataFrame) -> DataFrame:
    """Four fifths of the documents; the last fifth stays unseen to measure accuracy."""
    return docs.where(key_bucket(F.col("doc_id"), 5) != 0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of the whole ``documents`` table, with the rows held out of training marked."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_languages(docs, train(learning_rows(docs)))
    return found.select("doc_id", (key_bucket(F.col("doc_id"), 5) == 0).alias("held_out"),
                        "lang_pred", "score")
