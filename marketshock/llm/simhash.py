"""Near-duplicate documents by SimHash fingerprints, with pigeonring filtering.

A fingerprint has 64 bits; texts that share most word shingles differ in few of
them. To find all pairs within ``d`` bits without comparing all pairs, the bits are
cut into ``d + 1`` segments that form a ring. If two fingerprints differ in at most
``d`` bits, then from some segment on, every chain of ``n`` consecutive segments
differs in at most ``n - 1`` bits: the first is equal, the first two differ by at
most one bit, and so on. The join looks up the first two segments of every chain
(equal, and equal but for one bit); the budgets of the longer chains prune the
candidates before the full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketshock.llm.common import read_table
from marketshock.llm.components import component_roots
from marketshock.session import materialize

BITS = 64


def fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    spans = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in spans], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
        axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, text_hash, fingerprint)`` of every document.

    Null, empty and blank texts have fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([fingerprint(t.as_py(), shingle_words) for t in batch], pa.int64())

    return docs.select("doc_id", _text_hash().alias("text_hash"), simhash("text").alias("fingerprint"))


def _segments(count: int) -> list[tuple[int, int]]:
    """``(first bit, width)`` of ``count`` segments of nearly equal width."""
    edges = [BITS * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def near_pairs(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(u, v)`` between nodes whose fingerprints differ in 1 to ``max_distance`` bits.

    ``nodes`` has distinct fingerprints: ``(node, fingerprint)``. A pair may come out
    more than once.
    """
    ring = _segments(max_distance + 1)
    part = lambda column, i: F.shiftrightunsigned(column, ring[i][0]).bitwiseAND((1 << ring[i][1]) - 1)
    fp = F.col("fingerprint")

    def chain(i: int, flips: list[int]) -> list:
        """Keys of the chain that starts at segment ``i``, with each flip of its second segment."""
        following = (i + 1) % len(ring)
        return [F.struct(F.lit(i).alias("start"), part(fp, i).alias("first"),
                         part(fp, following).bitwiseXOR(F.lit(flip).cast("long")).alias("second"))
                for flip in flips]

    keys = [key for i in range(len(ring)) for key in chain(i, [0])]
    probes = [key for i in range(len(ring))
              for key in chain(i, [0] + [1 << b for b in range(ring[(i + 1) % len(ring)][1])])]
    stored = nodes.select(F.col("node").alias("v"), F.col("fingerprint").alias("other"),
                          F.inline(F.array(*keys)))
    looked_up = nodes.select(F.col("node").alias("u"), "fingerprint", F.inline(F.array(*probes)))
    differing = F.col("fingerprint").bitwiseXOR(F.col("other"))
    within_budgets = F.lit(False)
    for i in range(len(ring)):
        spent, kept = F.lit(0), F.col("start") == i
        for length in range(1, len(ring) + 1):
            spent = spent + F.bit_count(part(differing, (i + length - 1) % len(ring)))
            if length > 2:
                kept = kept & (spent <= length - 1)
        within_budgets = within_budgets | kept
    return (looked_up.join(stored, ["start", "first", "second"])
            .where(F.col("u") > F.col("v")).where(within_budgets)
            .where(F.bit_count(differing) <= max_distance).select("u", "v"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Component of every document: ``(doc_id, text_hash, fingerprint, component_id)``.

    Documents are linked when their fingerprints differ in at most ``max_distance``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links, so a
    document without any has its own. Texts with equal fingerprints are reduced to
    one node before the search, so thousands of copies cost one lookup. Documents
    without words share fingerprint 0 and are linked like any other. Rows that repeat
    a ``doc_id`` keep their own fingerprints.
    """
    prints = materialize(fingerprints(docs, shingle_words))
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("component_id"))
    if max_distance:
        nodes = materialize(classes.withColumn("node", F.col("fingerprint")))
        roots = component_roots(near_pairs(nodes, max_distance))
        linked = roots.union(roots.select("root", "root").distinct()).join(nodes, "node")
        least = linked.groupBy("root").agg(F.min("component_id").alias("least"))
        classes = (nodes.join(linked.select("node", "root").join(least, "root"), "node", "left")
                   .select("fingerprint", F.coalesce("least", "component_id").alias("component_id")))
    return prints.join(classes, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """The documents whose id names their component; all columns stay as they were.

    Where an id repeats with different texts, each text is judged on its own. Rows that
    repeat both are one document and share its fate. Rows without an id always stay.
    """
    classes = near_duplicates(docs, **options)
    copies = classes.where("doc_id <> component_id").select("doc_id", "text_hash")
    same = (F.col("d.doc_id") == F.col("c.doc_id")) & (_text_hash() == F.col("c.text_hash"))
    return docs.alias("d").join(copies.alias("c"), same, "left_anti")


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of the whole ``documents`` table, fingerprints as 16 hex digits."""
    classes = near_duplicates(read_table(spark, data_dir, "documents"))
    return classes.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
