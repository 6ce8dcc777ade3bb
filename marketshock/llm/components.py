"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketshock.session import materialize


#: A node with many links is spread over so many tasks.
SALTS = 16


def _join_least(links: DataFrame, least: DataFrame) -> DataFrame:
    """Add each node's ``m`` to its links; a node's links are split by their other end.

    The copies compress so well that Spark would take them for small and broadcast them.
    """
    spread = links.withColumn("salt", F.pmod(F.xxhash64("v"), F.lit(SALTS)).cast("int"))
    copies = least.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return spread.join(copies.hint("merge"), ["u", "salt"])


def _least_neighbour(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("u").agg(F.min("v").alias("m"))


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the least node around it."""
    both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = _least_neighbour(both).select("u", F.least("u", "m").alias("m"))
    return _join_least(both.where("v > u"), least).select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the least of them (``v < u`` in every link)."""
    least = _least_neighbour(links)
    moved = _join_least(links, least).where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v")))


def component_roots(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node that has a link.

    ``links`` holds pairs ``(u, v)`` of long ids; their order and repetition do not
    matter. Returns ``(node, root)`` for every linked node but the roots themselves.
    Each pass is a few joins, is checkpointed, and shortens long chains by a
    constant factor, so their number grows with the logarithm of the longest path.
    """
    links = materialize(links.where("u <> v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or not state[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        links = materialize(_small_star(_large_star(links)).distinct())
