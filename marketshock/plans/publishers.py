"""Matching of publisher names that are spelled in many ways."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketshock.functions.text import normalize_text
from marketshock.session import materialize


def name_pieces(name: Column | str) -> Column:
    """Distinct three-character pieces of a name without regard to case and outer space."""
    padded = F.concat(F.lit("  "), normalize_text(name, lower=True), F.lit(" "))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(padded) - 2), lambda i: F.substring(padded, i, F.lit(3))))


#: Names that one task looks up, and the known names that it compares them with.
NAMES_AT_ONCE, KNOWN_AT_ONCE = 4096, 65_536


def _most_similar(asked: pa.Table, listed: pa.Table, least: float) -> pa.Table:
    """For each name, the known name that shares the largest part of its pieces, if that is ``least`` or more."""
    entries = sorted(zip(listed["entry"].to_pylist(), listed["pieces"].to_pylist()),
                     key=lambda e: (e[0]["key"] is not None, e[0]["key"] or "", e[0]["match"]))
    having = defaultdict(list)
    for i, (_, pieces) in enumerate(entries):
        for piece in pieces:
            having[piece].append(i)
    having = {piece: np.array(found) for piece, found in having.items()}
    sizes = np.array([len(pieces) for _, pieces in entries])
    out = []
    for plain, pieces in zip(asked["plain"].to_pylist(), asked["pieces"].to_pylist()):
        known = [having[piece] for piece in pieces if piece in having]
        if known:
            shared = np.bincount(np.concatenate(known), minlength=len(entries))
            similarity = shared / (len(pieces) + sizes - shared)
            best = int(similarity.argmax())  # the first of equals has the smallest key
            if similarity[best] >= least:
                out.append({"plain": plain, "similarity": float(similarity[best]), "entry": entries[best][0]})
    return pa.Table.from_pylist(out, pa.schema([("plain", pa.string()), ("similarity", pa.float64()),
                                                ("entry", listed.schema.field("entry").type)]))


def match_names(names: DataFrame, known: DataFrame, least: float = 0.45) -> DataFrame:
    """Most similar entry of ``known`` for each name: ``(name, key, match, similarity)``, null without one.

    ``names`` has distinct values ``name``, ``known`` has ``key`` and ``match``. Similarity is the share of
    pieces in both names among those in either. Ties go to the smallest key.

    Every name meets every known name. Both are dealt evenly into blocks, so that no task depends on how
    common a piece is.
    """
    spellings = names.select(normalize_text("name", lower=True).alias("plain")).where("plain is not null").distinct()
    asked = materialize(spellings.select("plain", name_pieces("plain").alias("pieces")))
    listed = materialize(known.where(F.col("match").isNotNull()).groupBy(normalize_text("match", lower=True).alias("plain"))
                         .agg(F.min(F.struct("key", "match")).alias("entry"))
                         .select("entry", name_pieces("plain").alias("pieces")))
    parts, blocks = -(-asked.count() // NAMES_AT_ONCE) or 1, -(-listed.count() // KNOWN_AT_ONCE) or 1

    def own(column: str, count: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = asked.withColumn("part", own("plain", parts)).withColumn("block", every(blocks))
    right = listed.withColumn("block", own("entry", blocks)).withColumn("part", every(parts))
    similar = left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInArrow(
        lambda one, other: _most_similar(one, other, least),
        f"plain string, similarity double, entry {listed.schema['entry'].dataType.simpleString()}")
    best = similar.groupBy("plain").agg(F.min(F.struct((-F.col("similarity")).alias("distance"), "entry")).alias("best"))
    return (names.withColumn("plain", normalize_text("name", lower=True)).join(best, "plain", "left")
            .select("name", F.col("best.entry.key").alias("key"), F.col("best.entry.match").alias("match"),
                    (-F.col("best.distance")).alias("similarity")))


def publisher_match(title_sales: DataFrame, game_events: DataFrame, listings: DataFrame, least: float = 0.45) -> DataFrame:
    """Listed publisher that each publisher name of the sales chart and the events most resembles."""
    names = (title_sales.select(F.col("publisher").alias("name")).union(game_events.select("publisher"))
             .where("name is not null").distinct())
    stocks = listings.where("kind = 'stock'").select(F.col("symbol").alias("key"), F.col("publisher").alias("match"))
    return match_names(names, stocks, least).toDF("publisher", "symbol", "listed_publisher", "similarity")
