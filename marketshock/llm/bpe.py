"""Byte-pair encoding of whole documents, with reuse of content-defined chunks.

A rolling hash over the last bytes decides where a text is cut, so a passage that
several documents share is cut alike in all of them, and a task encodes each of its
chunks once. Tokens may span a cut, so every join is then repaired: the text around
it is encoded again, out to the nearest places on both sides where the chunks'
tokens must agree with those of the whole text. Such a place lies between a visible
ASCII character and white space: the vocabulary's split pattern always parts words
there, whatever stands before or after.
"""

from __future__ import annotations

import base64
import re
from collections import OrderedDict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketshock.llm.common import read_table, tokenizer_file

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the vocabulary splits text into words before merging, and its one added token.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{20000,}")
#: A cut follows one byte in ``2 ** CUT_BITS``.
CUT_BITS = 9
#: Encoded chunks that a task remembers; beyond that it forgets the longest unused.
CACHED_CHUNKS = 20_000
_DOCUMENTS_AT_ONCE = 256
_GEAR = np.random.default_rng(7).integers(0, 2**32, 256, np.uint32)


@lru_cache(maxsize=2)
def load(vocabulary: bytes) -> tiktoken.Encoding:
    """Encoding for a rank file, made once per process; the added token takes the first free id."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def cut(text: bytes, bits: int = CUT_BITS) -> list[bytes]:
    """Cut a UTF-8 text, between characters, where the rolling hash of 32 bytes ends in zeros."""
    codes = np.frombuffer(text, np.uint8)
    rolling = _GEAR[codes]
    for shift in (1, 2, 4, 8, 16):
        if len(rolling) > shift:
            rolling[shift:] = rolling[shift:] + (rolling[:-shift] << np.uint32(shift))
    edges = []
    for edge in (np.flatnonzero(rolling >> np.uint32(32 - bits) == 0) + 1).tolist():
        while edge < len(text) and text[edge] & 0xC0 == 0x80:
            edge += 1
        if edge < len(text) and (not edges or edge > edges[-1]):
            edges.append(edge)
    return [text[a:b] for a, b in zip([0, *edges], [*edges, len(text)])] if text else []


class Chunk(NamedTuple):
    """Tokens between the first and the last safe place of a chunk, and those places."""

    first: int
    last: int
    inner: np.ndarray


class ChunkEncoder:
    """Encodes texts from remembered chunks; the tokens equal those of encoding each text whole."""

    def __init__(self, encoding: tiktoken.Encoding, bits: int = CUT_BITS):
        self.encoding, self.bits = encoding, bits
        tokens = [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]
        self.widths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.known: OrderedDict[bytes, Chunk] = OrderedDict()

    def _tokens(self, text: bytes) -> np.ndarray:
        """Token ids of a text. Very long white space would overflow the pattern's stack and is merged on its own."""
        left, parts, start = text.decode(), [], 0
        for run in LONG_SPACE.finditer(left):
            # The pattern leaves the last character of white space to the word that follows.
            end = run.end() - (run.end() < len(left) and not left.startswith(END_OF_TEXT, run.end()))
            parts += [self._pieces(left[start:run.start()]), self._space(left[run.start():end])]
            start = end
        return np.concatenate([*parts, self._pieces(left[start:])]) if parts else self._pieces(left)

    def _pieces(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype(np.int32)

    def _space(self, text: str) -> np.ndarray:
        return np.array(self.encoding._encode_single_piece(text), np.int32)

    def _chunk(self, text: bytes, tokens: np.ndarray) -> Chunk:
        codes = np.frombuffer(text, np.uint8)
        visible, space = (codes > 0x20) & (codes < 0x7F), (codes == 0x20) | (codes == 0x0A)
        safe = np.flatnonzero(visible[:-1] & space[1:]) + 1
        if not len(safe):
            return Chunk(-1, -1, tokens[:0])
        starts = np.cumsum(self.widths[tokens]) - self.widths[tokens]
        a, b = np.searchsorted(starts, (safe[0], safe[-1]))
        return Chunk(int(safe[0]), int(safe[-1]), tokens[a:b])

    def _chunks(self, texts: list[bytes]) -> dict[bytes, Chunk]:
        distinct = dict.fromkeys(texts)
        new = [t for t in distinct if t not in self.known]
        self.known.update((t, self._chunk(t, tokens)) for t, tokens in zip(new, map(self._tokens, new)))
        for t in distinct:
            self.known.move_to_end(t)
            distinct[t] = self.known[t]
        while len(self.known) > CACHED_CHUNKS:
            self.known.popitem(last=False)
        return distinct

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of every text."""
        cuts = [cut(t.encode(), self.bits) for t in texts]
        chunks = self._chunks([c for parts in cuts for c in parts])
        joins, plans = [], []
        for parts in cuts:
            plan, open_text = [], b""
            for part in parts:
                chunk = chunks[part]
                if chunk.first < 0:  # no safe place: the repair reaches over the whole chunk
                    open_text += part
                    continue
                joins.append(open_text + part[:chunk.first])
                plan += [len(joins) - 1, chunk.inner]
                open_text = part[chunk.last:]
            joins.append(open_text)
            plans.append([*plan, len(joins) - 1])
        repaired = [self._tokens(text) for text in joins]
        return [np.concatenate([repaired[x] if isinstance(x, int) else x for x in plan]) for plan in plans]


def _lists(ids: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))


def coding_udf(vocabulary: bytes, decode: bool = False):
    """A function of a text column that returns a struct of ``token_ids`` and ``decoded``.

    ``decoded`` is the text that the ids stand for if ``decode`` is set, else null. A null
    text has no tokens.
    """

    @F.arrow_udf("token_ids array<int>, decoded string")
    def code(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = load(vocabulary)
        encoder = ChunkEncoder(encoding)
        for batch in texts:
            for start in range(0, len(batch), _DOCUMENTS_AT_ONCE):
                some = batch[start:start + _DOCUMENTS_AT_ONCE].to_pylist()
                ids = encoder.encode([t or "" for t in some])
                back = [encoding.decode(i.tolist()) for i in ids] if decode else [None] * len(ids)
                yield pa.StructArray.from_arrays([_lists(ids), pa.array(back, pa.string())], ["token_ids", "decoded"])

    return code


def decode_udf(vocabulary: bytes):
    """A function of a column of stored token ids that returns their text."""

    @F.arrow_udf("string")
    def decode(tokens: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = load(vocabulary)
        for batch in tokens:
            for start in range(0, len(batch), _DOCUMENTS_AT_ONCE):
                some = batch[start:start + _DOCUMENTS_AT_ONCE]
                yield pa.array([encoding.decode(ids.as_py() or []) for ids in some], pa.string())

    return decode


def encode_documents(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``(doc_id, token_ids)`` of every document."""
    return docs.select("doc_id", coding_udf(vocabulary)("text")["token_ids"].alias("token_ids"))


def decode_documents(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """Add the column ``decoded``: the text that ``token_ids`` stand for."""
    return encoded.withColumn("decoded", decode_udf(vocabulary)("token_ids"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode the whole ``documents`` table; return counts and digests of both results."""
    vocabulary = tokenizer_file(VOCABULARY)
    docs = read_table(spark, data_dir, "documents")
    coded = docs.select("doc_id", coding_udf(vocabulary, decode=True)("text").alias("c")).select("doc_id", "c.*")
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
