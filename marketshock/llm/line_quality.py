"""Document quality from a linear-chain conditional random field over lines.

The field labels every line good or bad from its own features and those of its
neighbours, and learns how labels follow each other. Forward-backward gives each
line's probability of being good; their mean, weighted by line length, is turned
into the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketshock.llm.common import bounded_sample, key_bucket, read_table

PREDICT_GOOD_FROM = 0.7
#: Longer documents are learned in runs of so many lines.
LEARNED_RUN = 64
FEATURES = 12
_LETTER, _UPPER, _DIGIT, _SPACE, _PLAIN, _SYMBOL = range(6)


def _kinds() -> np.ndarray:
    """Kind of each character up to U+024F; later ones count as letters."""
    kinds = np.full(0x250, _SYMBOL, np.uint8)
    for code in range(0x250):
        c = chr(code)
        if c.isalpha():
            kinds[code] = _UPPER if c.isupper() else _LETTER
        elif c.isdigit():
            kinds[code] = _DIGIT
        elif c.isspace():
            kinds[code] = _SPACE
        elif c in ".,;:'\"-()?":
            kinds[code] = _PLAIN
    return kinds


_KINDS = _kinds()


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of every line, and their lengths plus one; an empty text is one empty line."""
    lines = (text or "").split("\n")
    lengths = np.fromiter(map(len, lines), np.int64, len(lines)) + 1
    codes = np.frombuffer(f"{text or ''}\n".encode("utf-32-le"), "<u4")
    kinds = np.where(codes < len(_KINDS), _KINDS[np.minimum(codes, len(_KINDS) - 1)], _LETTER)
    starts = np.cumsum(lengths) - lengths
    count = {k: np.add.reduceat(kinds == k, starts, dtype=np.int64) for k in range(6)}
    words = [line.split() for line in lines]
    n_words = np.fromiter(map(len, words), np.int64, len(words))
    distinct = np.fromiter((len(set(w)) for w in words), np.int64, len(words))
    seen: set[str] = set()
    repeated = np.array([bool(line) and (line in seen or seen.add(line) or False) for line in lines])
    letters, some = count[_LETTER] + count[_UPPER], np.maximum(n_words, 1)
    columns = [
        np.log(lengths) / 8, np.log1p(n_words) / 6, letters / lengths, count[_UPPER] / np.maximum(letters, 1),
        count[_DIGIT] / lengths, np.minimum(count[_PLAIN] / some, 2), np.minimum(count[_SYMBOL] / some, 3),
        np.minimum(lengths / some, 30) / 10, distinct / some, repeated, n_words == 0,
        np.fromiter((line.rstrip().endswith((".", "?", "!", ":")) for line in lines), bool, len(lines)),
    ]
    return np.stack(columns, axis=1).astype(np.float32), lengths


def with_neighbours(x: np.ndarray) -> np.ndarray:
    """Each line's features, those of the lines before and after it (zero at the ends), and a constant."""
    none = np.zeros((1, x.shape[1]), x.dtype)
    return np.hstack([x, np.vstack([none, x[:-1]]), np.vstack([x[1:], none]), np.ones((len(x), 1), x.dtype)])


def forward_backward(good: list[np.ndarray], follows: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Probability of each line being good, and the expected number of label successions.

    ``good`` has each document's line scores in favour of good; ``follows`` the score of
    label ``j`` after label ``i``. Documents advance together, line by line.
    """
    order = np.argsort([-len(g) for g in good], kind="stable")
    lengths = np.array([len(good[i]) for i in order])
    padded = np.zeros((lengths[0], len(good)))
    for k, i in enumerate(order):
        padded[:len(good[i]), k] = good[i]
    up = 1 / (1 + np.exp(-np.clip(padded, -30, 30)))
    emit, step = np.stack([1 - up, up], axis=2), np.exp(follows)
    active = [int(np.searchsorted(-lengths, -t, side="left")) for t in range(len(padded))]  # longer than t
    ahead, back = emit.copy(), np.ones_like(emit)
    ahead[0] /= ahead[0].sum(axis=1, keepdims=True)
    for t in range(1, len(padded)):
        n = active[t]
        ahead[t, :n] *= ahead[t - 1, :n] @ step
        ahead[t, :n] /= ahead[t, :n].sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(len(padded) - 1, 0, -1):
        n = active[t]
        after = emit[t, :n] * back[t, :n]
        joint = ahead[t - 1, :n, :, None] * step * after[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        back[t - 1, :n] = after @ step.T
        back[t - 1, :n] /= back[t - 1, :n].sum(axis=1, keepdims=True)
    both = ahead * back
    marginal = both[:, :, 1] / both.sum(axis=2)
    found = [np.zeros(0)] * len(good)
    for k, i in enumerate(order):
        found[i] = marginal[:lengths[k], k]
    return found, pairs


#: Lines, padding included, that go through the field at a time unless one document has more.
PADDED_LINES = 1 << 16


@dataclass
class LineField:
    weights: np.ndarray
    follows: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def _evidence(self, features: list[np.ndarray], lengths: list[np.ndarray]) -> np.ndarray:
        """Length-weighted mean of the lines' probabilities of being good."""
        good = [with_neighbours(x) @ self.weights for x in features]
        found, order, start = np.zeros(len(good)), np.argsort([-len(g) for g in good], kind="stable"), 0
        while start < len(good):  # documents of like length advance together, so that little is padded
            some = order[start:start + max(PADDED_LINES // len(good[order[start]]), 1)]
            marginals, _ = forward_backward([good[i] for i in some], self.follows)
            found[some] = [np.average(m, weights=lengths[i]) for i, m in zip(some, marginals)]
            start += len(some)
        return found

    def scores(self, features: list[np.ndarray], lengths: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.slope * self._evidence(features, lengths) - self.offset))

    @classmethod
    def fit(cls, features: list[np.ndarray], lengths: list[np.ndarray], labels: np.ndarray,
            steps: int = 250) -> LineField:
        """Learn from documents whose lines all carry the document's label."""
        runs = [(with_neighbours(x)[k:k + LEARNED_RUN], y) for x, y in zip(features, labels)
                for k in range(0, len(x), LEARNED_RUN)]
        x, y = np.vstack([r for r, _ in runs]), np.repeat([y for _, y in runs], [len(r) for r, _ in runs])
        ends = np.cumsum([len(r) for r, _ in runs])[:-1]
        steady = np.diag([sum(len(r) - 1 for r, y in runs if y == k) for k in (0, 1)])
        theta = np.zeros(x.shape[1] + 4)
        mean, square = np.zeros_like(theta), np.zeros_like(theta)
        for step in range(1, steps + 1):  # Adam on the penalised likelihood
            follows = theta[-4:].reshape(2, 2)
            marginals, pairs = forward_backward(np.split(x @ theta[:-4], ends), follows)
            slope = np.concatenate([(y - np.concatenate(marginals)) @ x, (steady - pairs).ravel()]) / len(x)
            slope -= 1e-3 * theta
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
            theta = theta + 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        field = cls(theta[:-4], theta[-4:].reshape(2, 2))
        field.slope, field.offset = _calibrate(field._evidence(features, lengths), labels)
        return field


def _calibrate(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve from evidence to the share of good documents."""
    x, theta = np.stack([evidence, np.ones_like(evidence)], axis=1), np.zeros(2)
    for _ in range(30):  # Newton steps with a small penalty
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        theta = theta + np.linalg.solve(curve, x.T @ (labels - p) - 0.01 * theta)
    return max(float(theta[0]), 0.0), float(theta[1])


def train(docs: DataFrame, labels: DataFrame, train_rows: int = 5000) -> LineField | None:
    """Fit the field on about ``train_rows`` labelled documents; None if there are none.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, null unknown). Only line
    features reach the driver, never texts.
    """
    known = labels.where("quality is not null").select(F.col("doc_id").alias("labelled"), "quality")

    @F.arrow_udf("struct<features:binary,lengths:binary>")
    def describe(texts: pa.Array) -> pa.Array:
        found = (line_features(t.as_py()) for t in texts)
        return pa.array([{"features": x.tobytes(), "lengths": n.tobytes()} for x, n in found],
                        pa.struct([("features", pa.binary()), ("lengths", pa.binary())]))

    sample = F.broadcast(bounded_sample(known, "labelled", train_rows))  # bounded by train_rows
    rows = (docs.join(sample, F.col("doc_id") == F.col("labelled"))
            .select("labelled", "quality", describe("text").alias("d"))
            .select("labelled", "quality", "d.*").orderBy("labelled", "features").toArrow().to_pylist())
    if not rows:
        return None
    return LineField.fit([np.frombuffer(r["features"], np.float32).reshape(-1, FEATURES) for r in rows],
                         [np.frombuffer(r["lengths"], np.int64) for r in rows],
                         np.array([r["quality"] for r in rows], float))


def quality_udf(field: LineField | None):
    """A function of a text column that returns its quality from 0 to 1 (0.5 without a model)."""

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            for start in range(0, len(batch), 256):
                found = [line_features(t.as_py()) for t in batch[start:start + 256]]
                yield pa.array(field.scores([x for x, _ in found], [n for _, n in found]) if field
                               else np.full(len(found), 0.5))

    return score


def score_documents(docs: DataFrame, field: LineField | None) -> DataFrame:
    """``(doc_id, score)`` of every document, from its text alone; null texts count as empty."""
    return docs.select("doc_id", quality_udf(field)("text").alias("score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the whole ``documents`` table; a quarter of the rows is held out of training."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = key_bucket(F.col("doc_id"), 4) == 2
    scored = score_documents(docs, train(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= PREDICT_GOOD_FROM).cast("int").alias("predicted"))
