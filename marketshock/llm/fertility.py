"""Quality rules from tokeniser fertility: how a public vocabulary breaks a text up.

Fluent text in a language splits into pieces of a typical length, rarely falls back
to single bytes and spreads over many different pieces. What is typical is learned
from the quartiles of all documents of a language and length, so shouting, symbol
noise, encoded data and repetition fall outside. Wide limits for each script hold
besides, and alone where a language has too few documents. Counts of words, symbols
and repeated lines and passages accompany them as basic rules.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketshock.llm.common import read_table, tokenizer_file
from marketshock.session import materialize

VOCABULARY = "piece_bpe_32k.model"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Tokens from which on the entropy of fluent text hardly grows with its length.
ENTROPY_TOKENS = 256
#: Powers of two that part documents by their tokens; all shorter or longer ones join the ends.
SHORTEST, LONGEST = 4, 9
#: Interquartile ranges beyond a quartile at which a language's band ends.
REACH = 2.0
#: Different documents that a band is learned from at least.
MIN_DOCUMENTS = 30
_SYMBOLS = re.compile(r"[#*$%&|<>]")


class Band(NamedTuple):
    """What fluent text of a script keeps to in any language."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_share: float
    min_entropy: float


#: Script: first code point of its blocks, and its band. The vocabulary covers Latin best.
SCRIPTS = {
    "latin": (0x0041, Band(1.20, 12.0, 0.20, 0.70)),
    "greek": (0x0370, Band(0.60, 8.0, 0.70, 0.50)),
    "cyrillic": (0x0400, Band(0.90, 8.0, 0.40, 0.55)),
    "semitic and indic": (0x0530, Band(0.30, 8.0, 1.00, 0.40)),
    "extended latin and greek": (0x1E00, Band(0.60, 12.0, 0.70, 0.50)),
    "symbols": (0x2000, Band(0.60, 8.0, 0.50, 0.50)),
    "east asian": (0x2E80, Band(0.30, 8.0, 1.00, 0.40)),
}
_STARTS = np.array([start for start, _ in SCRIPTS.values()])
RESULT = pa.struct([
    ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
    ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()),
    ("kept", pa.bool_()), ("script", pa.string()), ("chars_per_token", pa.float64()),
    ("byte_share", pa.float64()), ("token_entropy", pa.float64()), ("length", pa.int32())])
MEASURES = ("chars_per_token", "byte_share", "token_entropy")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of five words found at least twice in the text."""
    windows = list(zip(*(words[k:] for k in range(WINDOW))))
    seen = Counter(windows)
    if len(seen) == len(windows):
        return 0
    covered = np.zeros(len(words), bool)
    at = np.array([k for k, window in enumerate(windows) if seen[window] > 1])
    for k in range(WINDOW):
        covered[at + k] = True
    return int(covered.sum())


def basic_counts(text: str) -> dict:
    """Word, symbol and repetition counts; words are parted by ASCII white space alone."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.encode().split()]
    repeats = repeated_words(words)
    return {
        "n_words": len(words),
        "word_chars": len(text) - sum(map(text.count, " \t\n\v\f\r")),
        "n_symbols": len(_SYMBOLS.findall(text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeats,
        "base_failed": len(words) < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * len(words),
    }


def main_script(text: str) -> str:
    """Script of most characters from ``A`` on; Latin if there are none."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    found = np.searchsorted(_STARTS, codes[codes >= _STARTS[0]], side="right") - 1
    return list(SCRIPTS)[np.bincount(found, minlength=1).argmax()]


def fertility(ids: np.ndarray, chars: int, is_byte: np.ndarray) -> dict:
    """Characters per token, share of byte tokens, and entropy against the most that so many tokens allow."""
    if not len(ids):
        return {"chars_per_token": 0.0, "byte_share": 0.0, "token_entropy": 0.0}
    counts = np.bincount(ids)
    shares = counts[counts > 0] / len(ids)
    most = np.log2(max(2, min(len(ids), ENTROPY_TOKENS)))
    return {"chars_per_token": chars / len(ids), "byte_share": float(is_byte[ids].mean()),
            "token_entropy": float(-(shares * np.log2(shares)).sum() / most)}


def within(band: Band, found: dict) -> bool:
    return (band.min_chars_per_token <= found["chars_per_token"] <= band.max_chars_per_token
            and found["byte_share"] <= band.max_byte_share
            and found["token_entropy"] >= band.min_entropy)


def quality_udf(vocabulary: bytes):
    """A function of a text column: all counts and measures, and the length class.

    ``kept`` is the verdict of the basic rules and the limits of the script.
    """

    @F.arrow_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
                 "base_failed boolean, kept boolean, script string, chars_per_token double,"
                 "byte_share double, token_entropy double, length int")
    def judge(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        is_byte = np.array([pieces.is_byte(i) for i in range(pieces.get_piece_size())])
        for batch in texts:
            rows = []
            for value in batch:
                text = value.as_py() or ""
                row = basic_counts(text) | {"script": main_script(text)}
                ids = np.array(pieces.encode(text), np.int64)
                row |= fertility(ids, len(text), is_byte)
                row["length"] = min(max(len(ids).bit_length() - 1, SHORTEST), LONGEST)
                row["kept"] = not row["base_failed"] and within(SCRIPTS[row["script"]][1], row)
                rows.append(row)
            yield pa.array(rows, RESULT)

    return judge


def _measured(docs: DataFrame, vocabulary: bytes, kept: Column) -> DataFrame:
    """``kept`` as ``doc``, what was ``found`` in the text, and the ``language``, or the script if that is unknown."""
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None)
    return (docs.select(kept.alias("doc"), lang.alias("language"), quality_udf(vocabulary)("text").alias("found"))
            .withColumn("language", F.coalesce("language", "found.script")))


def language_bands(measured: DataFrame) -> DataFrame:
    """``(language, length, band)`` from the quartiles of all documents that pass the basic rules.

    ``length`` is null in the band of a whole language. Exact copies have equal
    measures and count once, so a text that is repeated often does not set the band.
    """
    different = (measured.where("not found.base_failed")
                 .select("language", "found.length", *[f"found.{m}" for m in MEASURES]).distinct())
    quartiles = [F.percentile(F.round(m, 3), F.array(F.lit(0.25), F.lit(0.75))).alias(m) for m in MEASURES]
    low = lambda m: F.col(m)[0] - REACH * (F.col(m)[1] - F.col(m)[0])
    high = lambda m: F.col(m)[1] + REACH * (F.col(m)[1] - F.col(m)[0])
    band = F.struct(low("chars_per_token").alias("min_chars_per_token"),
                    high("chars_per_token").alias("max_chars_per_token"),
                    high("byte_share").alias("max_byte_share"), low("token_entropy").alias("min_entropy"))
    return (different.rollup("language", "length").agg(F.count("*").alias("n"), *quartiles)
            .where((F.col("n") >= MIN_DOCUMENTS) & F.col("language").isNotNull())
            .select("language", "length", band.alias("band")))


def _judged(measured: DataFrame, bands: DataFrame) -> DataFrame:
    """``measured`` with the final verdict ``kept``; documents without a band keep that of their script."""
    exact = bands.where("length is not null")
    whole = bands.where("length is null").select("language", F.col("band").alias("whole"))
    band = F.coalesce("band", "whole")
    inside = (F.col("found.chars_per_token").between(band["min_chars_per_token"], band["max_chars_per_token"])
              & (F.col("found.byte_share") <= band["max_byte_share"])
              & (F.col("found.token_entropy") >= band["min_entropy"]))
    return (measured.withColumn("length", F.col("found.length"))
            .join(F.broadcast(exact), ["language", "length"], "left").join(F.broadcast(whole), "language", "left")
            .select("doc", "found", (F.col("found.kept") & F.coalesce(inside, F.lit(True))).alias("kept")))


def judge_documents(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``doc_id`` and the rules' counts, measures and verdict for every document.

    A null text counts as empty; texts of fewer than ten words are never kept.
    """
    measured = materialize(_measured(docs, vocabulary, F.col("doc_id")))
    names = [field.name for field in RESULT if field.name != "length"]
    return (_judged(measured, materialize(language_bands(measured)))
            .select(F.col("doc").alias("doc_id"), *["kept" if n == "kept" else f"found.{n}" for n in names]))


def keep_fluent(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Documents that pass the rules; all columns stay as they were.

    Texts are split once: documents are stored with their measures until the bands are learned.
    Rows of a repeated ``doc_id`` are judged one by one. A null text counts as empty and goes.
    """
    measured = materialize(_measured(docs, vocabulary, F.struct("*")))
    return _judged(measured, materialize(language_bands(measured))).where("kept").select("doc.*")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules applied to the whole ``documents`` table."""
    return judge_documents(read_table(spark, data_dir, "documents"), tokenizer_file(VOCABULARY))
