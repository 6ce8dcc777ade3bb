"""Spelling variants: words of the corpus that differ by one inserted, deleted or replaced letter.

The vocabulary is an automaton that accepts its words. Composed with a transducer that makes
one edit, and with the automaton again, it accepts exactly the pairs of words one edit apart.

Two such words share their first or their last half. Words are therefore grouped by their
halves, read forwards and backwards. A group is the part of the vocabulary behind one state:
all pairs found from there start with the shared half. Groups fit into a task each; one that
is too large is divided again by the halves of what its words do not share.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketshock.llm.common import read_table
from marketshock.session import materialize

#: For every byte of a Latin-1 text: letters, accents included, with A to Z lower-cased; a space for all others.
RUNS = re.sub(rb"[^A-Za-z\xC0-\xFF]", b" ", bytes(range(256))).lower()
#: One word in so many loses a letter, as if mistyped.
TYPO_ONE_IN = 97
#: Different words that a task counts before it passes them on.
COUNTED_AT_ONCE = 200_000
#: Words that one task composes at a time, and the most that share a half before it is divided.
WORDS_IN_TASK, WORDS_IN_GROUP = 50_000, 20_000


def letter_runs(text: str) -> list[bytes]:
    """Runs of the letters A to Z, lower-cased, and À to ÿ. They are in Latin-1, where each letter is one byte."""
    return text.encode("latin-1", "replace").translate(RUNS).split()


def with_typos(run: bytes, doc: int) -> bytes:
    """The run, or the run without one letter; which, depends on document and run alone.

    ``doc`` is the checksum of the document's id and a colon; the run, in UTF-8, is added to it.
    """
    chance = zlib.crc32(run if run.isascii() else run.decode("latin-1").encode(), doc)
    if chance % TYPO_ONE_IN:
        return run
    at = chance % len(run)
    return run[:at] + run[at + 1:]


def count_words(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """Words of whole texts with their occurrences: ``(word, n)``.

    Only A to Z are lower-cased. A null text has no words. Rows of a repeated ``doc_id`` all count.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: defaultdict[bytes, int] = defaultdict(int)

        def passed_on() -> pa.RecordBatch:
            out = pa.record_batch({"word": pa.array([w.decode("latin-1") for w in words], pa.string()),
                                   "n": pa.array(words.values(), pa.int64())})
            words.clear()
            return out

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                doc = zlib.crc32(f"{doc_id}:".encode())
                for run, n in Counter(letter_runs(text or "")).items():
                    if len(run) >= least_letters:
                        words[with_typos(run, doc)] += n
                if len(words) >= COUNTED_AT_ONCE:
                    yield passed_on()
        yield passed_on()

    return (docs.select("doc_id", "text").mapInArrow(counted, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n"))
            .where((F.length("word") >= least_letters) & (F.col("n") >= least_count)))


class Acceptor:
    """Minimal automaton of a set of words: words share the states of equal beginnings and of equal endings."""

    def __init__(self, words: Iterable[str]):
        self.arcs: list[dict[str, int]] = [{}]  # letter to next state
        self.final = [False]
        for word in words:
            state = 0
            for letter in word:
                if letter not in self.arcs[state]:
                    self.arcs[state][letter] = len(self.arcs)
                    self.arcs.append({})
                    self.final.append(False)
                state = self.arcs[state][letter]
            self.final[state] = True
        # A state's successors have larger numbers, so they are merged before it.
        merged, known = list(range(len(self.arcs))), {}
        for state in reversed(merged.copy()):
            self.arcs[state] = {letter: merged[after] for letter, after in self.arcs[state].items()}
            merged[state] = known.setdefault((self.final[state], frozenset(self.arcs[state].items())), state)

    def common_endings(self, one: int, other: int, but: str = "") -> Iterator[str]:
        """What is accepted from both states and does not begin with the letter ``but``."""
        path: list[str] = []
        left = [(0, "", one, other)]
        while left:
            depth, letter, one, other = left.pop()
            path[depth:] = letter
            if self.final[one] and self.final[other]:
                yield "".join(path)
            for letter in self.arcs[one].keys() & self.arcs[other].keys():
                if path or letter != but:
                    left.append((len(path), letter, self.arcs[one][letter], self.arcs[other][letter]))

    def one_edit_pairs(self) -> Iterator[tuple[str, str]]:
        """Pairs of accepted words one edit apart, each once: composition with the edit and the automaton again.

        Up to the edit both words take the same path; behind it both must accept the same ending.
        """
        path: list[str] = []
        left = [(0, "", 0)]
        while left:
            depth, letter, state = left.pop()
            path[depth:] = letter
            ways = list(self.arcs[state].items())
            for i, (letter, after) in enumerate(ways):
                left.append((len(path), letter, after))
                # A letter beside equal ones counts as inserted behind them.
                edits = [("", state, letter), *((other, instead, "") for other, instead in ways[:i])]
                for other, instead, but in edits:
                    for ending in self.common_endings(instead, after, but):
                        start = "".join(path)
                        yield start + other + ending, start + letter + ending


def _share_half(groups: DataFrame) -> DataFrame:
    """Put each word into the groups of its halves: ``(key, word, rest, least)``.

    A group's words share what ``key`` says and differ in ``rest``, which has ``least`` letters or
    one more. Of two words one edit apart, the first half or the last half of these is the same.
    """
    first, last = F.ceil(F.col("least") / 2).cast("int"), F.floor(F.col("least") / 2).cast("int")
    size = F.length("rest")
    ends = [(">", F.substring("rest", F.lit(1), first), F.substring("rest", first + 1, size), last),
            ("<", F.substring("rest", size - last + 1, last), F.substring("rest", F.lit(1), size - last), first)]
    halves = [F.struct(F.concat("key", F.col("least").cast("string"), F.lit(side), shared).alias("key"), "word",
                       rest.alias("rest"), least.alias("least")) for side, shared, rest, least in ends]
    return groups.select(F.inline(F.array(*halves)))


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs ``(word, near)`` of different words one edit apart, in both directions."""
    start = words.select(F.lit("").alias("key"), "word", F.col("word").alias("rest"), F.length("word").alias("length"))
    groups = _share_half(start.withColumn("least", F.explode(F.array(F.col("length") - 1, "length"))).drop("length"))
    ready = None
    while True:
        groups = materialize(groups)
        # Short rests need no division: the alphabet bounds their number.
        large = F.broadcast(groups.where("least > 2").groupBy("key").count()
                            .where(F.col("count") > WORDS_IN_GROUP).select("key"))
        small = groups.join(large, "key", "left_anti")
        ready = small if ready is None else ready.union(small)
        groups = groups.join(large, "key")
        if groups.isEmpty():
            break
        groups = _share_half(groups)

    def compose(table: pa.Table) -> pa.Table:
        behind: defaultdict[str, dict[str, str]] = defaultdict(dict)
        for key, word, rest in zip(*(table[c].to_pylist() for c in ("key", "word", "rest"))):
            behind[key][rest] = word
        pairs = [sorted((words[one], words[other])) for words in behind.values() if len(words) > 1
                 for one, other in Acceptor(words).one_edit_pairs()]
        return pa.table({"word": pa.array([p[0] for p in pairs], pa.string()),
                         "near": pa.array([p[1] for p in pairs], pa.string())})

    tasks = -(-ready.count() // WORDS_IN_TASK) or 1
    found = (ready.groupBy(F.pmod(F.xxhash64("key"), F.lit(tasks)).alias("task"))
             .applyInArrow(compose, "word string, near string").distinct())
    # Both directions come from the same composition; a union of them would compose twice.
    turned = F.struct(F.col("near").alias("word"), F.col("word").alias("near"))
    return found.select(F.inline(F.array(F.struct("word", "near"), turned)))


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow forms to their end: ``(word, root)`` for words with a form.

    Every pass doubles the steps taken at once.
    """
    steps = materialize(forms)
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = materialize(steps.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.drop("moved")


def variant_groups(words: DataFrame, times: float = 2) -> DataFrame:
    """Form and root of every word: ``(word, form, root, n, n_near, form_n)``.

    ``words`` has ``(word, n)``, each word once. A word's form is the most frequent word one edit
    away (ties: the first in code-point order), if it occurs ``times`` as often as the word. The
    root is where its forms lead; a word without form is its own root. No words, no rows.
    """
    words = materialize(words)
    other = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    near = near_pairs(words).join(other, "near").groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    has_form = -F.col("best.n") >= times * F.col("n")
    found = materialize(words.join(near, "word", "left").select(
        "word", F.when(has_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, -F.col("best.n")).alias("form_n")))
    roots = _last_forms(found.where("form is not null").select("word", F.col("form").alias("root")))
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of the whole ``documents`` table."""
    return variant_groups(count_words(read_table(spark, data_dir, "documents")))
