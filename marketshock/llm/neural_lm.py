"""Language-model scores from a log-bilinear neural model over word classes.

The most frequent words are classes of their own; all others share classes by their
last letters. The model predicts the class of each word from the classes before it:
their vectors, weighted by position, add up to a prediction that is compared with
the vector of every class. It is trained by telling real words from noise
(noise-contrastive estimation), and normalised exactly when scoring. Equal windows of
classes are counted over the whole corpus and learned together, so training costs no more for
a corpus that repeats itself. Every task trains on its share of the windows; after each pass
the parameters of all tasks are averaged. Within a
shared class, words have their share of the corpus counts, so every word of the
corpus is counted.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketshock.llm.common import key_bucket, read_table
from marketshock.session import materialize

#: Words with a class of their own, and classes that the other words share.
OWN_CLASSES, SHARED_CLASSES = 448, 63
END = OWN_CLASSES
CLASSES = OWN_CLASSES + 1 + SHARED_CLASSES
#: Most frequent words whose counts every task holds; the counts of others are joined.
COMMON_WORDS = 200_000
CONTEXT = 2
#: Different words, and windows, that a task holds before it passes their counts on.
COUNTED_WORDS, COUNTED_WINDOWS = 200_000, 1 << 20
#: Windows that a task shuffles before it learns from them.
GATHERED = 1 << 18
#: Windows in one training step.
STEP = 1024
#: A frequent window is learned in portions of so many times the mean count, so that it outweighs no step.
PORTION = 4
#: Parts in which parameters are averaged, so that no task holds those of all others whole.
SLICES = 32


def words_of(text: str | None) -> list[bytes]:
    """Words parted by ASCII white space, with A-Z in lower case."""
    return (text or "").encode().lower().split()


def shared_class(word: bytes) -> int:
    return END + 1 + zlib.crc32(word[-2:]) % SHARED_CLASSES


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n)`` over all texts; each task adds up its own words before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(words_of(text.as_py()))
                if len(found) >= COUNTED_WORDS:
                    yield table(found)
                    found.clear()
        yield table(found)

    def table(found: Counter[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()).cast(pa.string()),
                                           pa.array(found.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _unpacked(state: np.ndarray, shapes: list[tuple[int, ...]]) -> list[np.ndarray]:
    """Views of the parameters, then of their mean squared slopes, in one flat array."""
    ends = np.cumsum([np.prod(shape) for shape in shapes])
    return [part.reshape(shape) for part, shape in zip(np.split(state, ends[:-1]), shapes)]


def add_rows(total: np.ndarray, places: np.ndarray, values: np.ndarray) -> None:
    """``np.add.at`` for rows, many times faster: equal places are brought together and added up at once."""
    order = np.argsort(places, kind="stable")
    places = places[order]
    starts = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
    total[places[starts]] += np.add.reduceat(values[order], starts, axis=0)


def learn(theta: list[np.ndarray], squares: list[np.ndarray], rows: np.ndarray, counts: np.ndarray, shares: np.ndarray,
          rate: float, rng: np.random.Generator, noise: int = 12, draws: int = 256) -> None:
    """One update by noise-contrastive estimation with the class frequencies as noise.

    Each row counts as often as ``counts`` says. The rows share ``draws`` noise words, weighed as ``noise`` of them for each real word.
    """
    vectors, weights, target, bias = theta
    log_noise = np.log(noise * shares).astype(np.float32)
    before = [vectors[rows[:, CONTEXT - 1 - i]] for i in range(CONTEXT)]
    predicted = sum(v * w for v, w in zip(before, weights))
    drawn = np.minimum(np.searchsorted(np.cumsum(shares), rng.random(draws)), CLASSES - 1)
    # Every row meets its own word and one shared draw of noise words.
    own = (predicted * target[rows[:, -1]]).sum(axis=1) + bias[rows[:, -1]] - log_noise[rows[:, -1]]
    other = predicted @ target[drawn].T + (bias[drawn] - log_noise[drawn])
    own_error = counts / (1 + np.exp(own))
    np.exp(np.negative(other, out=other), out=other)
    other += 1
    other_error = np.divide((np.float32(-noise / draws) * counts)[:, None], other, out=other)
    pull = own_error[:, None] * target[rows[:, -1]] + other_error @ target[drawn]
    slopes = [np.zeros_like(t) for t in theta]
    for i in range(CONTEXT):
        add_rows(slopes[0], rows[:, CONTEXT - 1 - i], pull * weights[i])
        slopes[1][i] = (pull * before[i]).sum(axis=0)
    add_rows(slopes[2], rows[:, -1], own_error[:, None] * predicted)
    add_rows(slopes[2], drawn, other_error.T @ predicted)
    add_rows(slopes[3], rows[:, -1], own_error)
    add_rows(slopes[3], drawn, other_error.sum(axis=0))
    for t, slope, square in zip(theta, slopes, squares):
        slope /= counts.sum()
        square *= 0.99
        square += 0.01 * slope ** 2
        t += rate * slope / (np.sqrt(square) + 1e-5)


def count_windows(docs: DataFrame, own: dict[bytes, int]) -> DataFrame:
    """``(window, n)``: how often each class follows each pair of classes, over all texts with their ends.

    ``own`` has the words with a class of their own. There are at most ``CLASSES ** 3`` windows, however
    large the corpus. Texts are classed and counted in one step, so each task has a single Python process.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for text in batch.column(0):
                found = [own[w] if w in own else shared_class(w) for w in words_of(text.as_py())]
                ids = np.array([*[END] * CONTEXT, *found, END])
                held.append((ids[:-2] * CLASSES + ids[1:-1]) * CLASSES + ids[2:])
                size += len(held[-1])
                if size >= COUNTED_WINDOWS:
                    yield table(held)
                    held, size = [], 0
        if held:
            yield table(held)

    def table(held: list[np.ndarray]) -> pa.RecordBatch:
        windows, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(windows.astype(np.int32)), pa.array(n)], ["window", "n"])

    return docs.select("text").mapInArrow(counted, "window int, n long").groupBy("window").agg(F.sum("n").alias("n"))


def _one_pass(windows: DataFrame, portion: float, state: np.ndarray, shapes: list, shares: np.ndarray,
              rate: float) -> np.ndarray:
    """Parameters after each task has learned from all its windows, averaged by their counts."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, rng, seen = state.copy(), np.random.default_rng(11), 0
        parts = _unpacked(own, shapes)
        for rows, n in gathered(batches):
            order = rng.permutation(len(rows))
            rows, n = rows[order], n[order]
            for start in range(0, len(rows), STEP):
                learn(parts[:4], parts[4:], rows[start:start + STEP], n[start:start + STEP], shares, rate, rng)
            seen += n.sum()
        if seen:
            slices = [part.tobytes() for part in np.array_split(own, SLICES)]
            yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array([seen] * SLICES, pa.float64()),
                                              pa.array(slices, pa.binary())], ["slice", "seen", "state"])

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        held, size = [], 0
        for batch in batches:
            window, n = batch["window"].to_numpy(), batch["n"].to_numpy()
            times = np.ceil(n / portion).astype(np.int64)
            rows = np.stack([window // CLASSES ** 2, window // CLASSES % CLASSES, window % CLASSES], axis=1)
            held.append((np.repeat(rows, times, axis=0), np.repeat((n / times).astype(np.float32), times)))
            size += len(held[-1][1])
            if size >= GATHERED:
                yield tuple(map(np.concatenate, zip(*held)))
                held, size = [], 0
        if held:
            yield tuple(map(np.concatenate, zip(*held)))

    def average(table: pa.Table) -> pa.Table:
        seen = table["seen"].to_numpy()
        states = [np.frombuffer(value.as_py(), np.float32) for value in table["state"]]
        mean = sum(n * own for n, own in zip(seen / seen.sum(), states)).astype(np.float32)
        return pa.table({"slice": table["slice"][:1], "state": pa.array([mean.tobytes()], pa.binary())})

    found = (windows.mapInArrow(train, "slice int, seen double, state binary").groupBy("slice")
             .applyInArrow(average, "slice int, state binary").toArrow().sort_by("slice"))
    return np.frombuffer(b"".join(found["state"].to_pylist()), np.float32) if found.num_rows else state


@dataclass
class LogBilinear:
    """``context`` has a vector per position and class; ``target`` and ``bias`` belong to predictions."""

    context: np.ndarray
    target: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(cls, windows: DataFrame, class_counts: np.ndarray, size: int = 32, passes: int = 3,
            rate: float = 0.02) -> LogBilinear:
        """Train on all ``windows`` with their counts."""
        mean = windows.agg(F.avg("n")).first()[0] or 1.0
        rng = np.random.default_rng(11)
        shares = (class_counts + 0.5) / (class_counts.sum() + 0.5 * CLASSES)
        theta = [rng.normal(0, 0.1, (CLASSES, size)), np.ones((CONTEXT, size)) / CONTEXT,
                 rng.normal(0, 0.1, (CLASSES, size)), np.log(shares)]
        shapes = [t.shape for t in theta] * 2
        state = np.concatenate([t.ravel() for t in theta] + [np.full(t.size, 1e-6) for t in theta]).astype(np.float32)
        for done in range(passes):
            state = _one_pass(windows, PORTION * mean, state, shapes, shares, rate * (1 - done / passes))
        vectors, weights, target, bias = _unpacked(state.astype(float), shapes)[:4]
        return cls(vectors[None] * weights[:, None], target, bias)

    def normalisers(self) -> np.ndarray:
        """Log of the sum over all classes, for every pair of classes before."""
        out = np.empty((CLASSES, CLASSES), np.float32)
        for last in range(CLASSES):
            scores = (self.context[0][last] + self.context[1]) @ self.target.T + self.bias
            most = scores.max(axis=1)
            out[last] = most + np.log(np.exp(scores - most[:, None]).sum(axis=1))
        return out

    def log_probabilities(self, classes: np.ndarray, normalisers: np.ndarray) -> np.ndarray:
        """Natural log of the probability of each class after those before it."""
        last, second = (np.concatenate([np.full(i, END), classes])[:len(classes)] for i in (1, 2))
        predicted = self.context[0][last] + self.context[1][second]
        scores = np.einsum("ij,ij->i", predicted, self.target[classes]) + self.bias[classes]
        return scores - normalisers[last, second]


@dataclass
class CorpusModel:
    """Everything that scoring needs but the counts of rarer words."""

    words: list[bytes]
    counts: np.ndarray
    documents: int
    tokens: int
    distinct: int
    class_tokens: np.ndarray
    class_words: np.ndarray
    network: LogBilinear | None = None

    def classes(self) -> dict[bytes, int]:
        return {word: k for k, word in enumerate(self.words[:OWN_CLASSES])}


def common_words(counts: DataFrame, most: int) -> pa.Table:
    """The most frequent words, at most ``most``, with their counts.

    A histogram of the counts gives the least count to take, so no task has to sort
    or gather more words than are returned.
    """
    level = F.floor(8 * F.log2("n"))
    words, least = 0, None
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        words += row["count"]
        if words > most:
            break
        least = row.level
    return counts.where(level >= least if least is not None else F.lit(False)).toArrow()


def fit_corpus_model(docs: DataFrame, counts: DataFrame) -> CorpusModel:
    """Summarise the word counts of ``docs`` and train the network on all of them."""
    top = common_words(counts, COMMON_WORDS).sort_by([("n", "descending"), ("word", "ascending")])
    words = [w.encode() for w in top["word"].to_pylist()]
    common = top["n"].to_numpy().astype(float)
    group = F.crc32(F.substring(F.col("word").cast("binary"), -2, 2)) % SHARED_CLASSES
    sums, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in counts.groupBy(group.alias("g")).agg(F.sum("n").alias("n"), F.count("*").alias("k")).collect():
        sums[END + 1 + row.g], kinds[END + 1 + row.g] = row.n, row.k
    tokens, distinct, documents = int(sums.sum()), int(kinds.sum()), docs.count()
    for word, n in zip(words[:OWN_CLASSES], common):
        sums[shared_class(word)] -= n
        kinds[shared_class(word)] -= 1
    model = CorpusModel(words, common, documents, tokens + documents, distinct + (documents > 0), sums, kinds)
    class_counts = sums.copy()
    class_counts[:min(len(common), OWN_CLASSES)] = common[:OWN_CLASSES]
    class_counts[END] = documents
    model.network = LogBilinear.fit(materialize(count_windows(docs, model.classes())), class_counts)
    return model


def _partial_scores(docs: DataFrame, model: CorpusModel) -> DataFrame:
    """What a document's own words tell, and the list of its rarer words, whose counts are still to be joined."""
    normalisers = model.network.normalisers()
    kind = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()),
                      ("score", pa.float64()), ("rare", pa.list_(pa.string()))])

    @F.arrow_udf("n_tokens long, n_known long, base double, score double, rare array<string>")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        place = {word: k for k, word in enumerate(model.words)}
        logs = np.log10(np.concatenate([model.counts, [model.documents, 0.5]]) + 0.5)  # then the end, and rare words
        logs[-1] = 0
        end, rare = len(place), len(place) + 1
        shared = np.array([shared_class(w) for w in model.words], int)
        within = np.log10(model.class_tokens + 0.5 * (model.class_words + 1))
        within[:END + 1] = 0
        whole = np.log10(model.tokens + 0.5 * (model.distinct + 1))
        for batch in texts:
            for start in range(0, len(batch), 256):
                rows = []
                for text in batch[start:start + 256]:
                    words = words_of(text.as_py())
                    at = np.array([*(place.get(w, rare) for w in words), end])
                    unknown = np.flatnonzero(at == rare)
                    missing = [words[i] for i in unknown]
                    classes = np.where(at < OWN_CLASSES, at, END)
                    others = (at >= OWN_CLASSES) & (at < end)
                    classes[others] = shared[at[others]]
                    classes[unknown] = [shared_class(w) for w in missing]
                    chain = model.network.log_probabilities(classes, normalisers).sum() / np.log(10)
                    rows.append({
                        "n_tokens": len(at), "n_known": len(at) - len(missing) - (model.documents == 0),
                        "base": logs[at].sum() - len(at) * whole,
                        "score": chain + logs[at[others]].sum() - within[classes].sum(),
                        "rare": [w.decode() for w in missing]})
                yield pa.array(rows, kind)

    return (docs.select("doc_id", F.monotonically_increasing_id().alias("row"), score("text").alias("s"))
            .select("row", "doc_id", "s.*"))


def score_documents(docs: DataFrame, counts: DataFrame, model: CorpusModel) -> DataFrame:
    """``(doc_id, n_tokens, n_known, base_score, score)`` of every document, in log10.

    A text's tokens are its words and one end; a null text has only the end. ``n_known``
    counts tokens seen in training. ``base_score`` is the smoothed word-frequency score,
    ``score`` that of the neural model. Repeated rows are scored each on its own.
    """
    parts = materialize(_partial_scores(docs, model))
    weight = F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.5))
    rare = (parts.select("row", "doc_id", F.explode("rare").alias("word")).join(counts, "word", "left")
            .select("row", "doc_id", F.lit(0).cast("long").alias("n_tokens"),
                    F.col("n").isNotNull().cast("long").alias("n_known"), weight.alias("base"), weight.alias("score")))
    return (parts.drop("rare").union(rare).groupBy("row", "doc_id")
            .agg(F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
                 F.sum("base").alias("base_score"), F.sum("score").alias("score")).drop("row"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the whole ``documents`` table; a fifth of it is held out of the counts and the training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = key_bucket(F.col("doc_id"), 5) == 1
    learned = docs.where(~held_out)
    counts = materialize(count_words(learned))
    model = fit_corpus_model(learned, counts)
    return score_documents(docs, counts, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
