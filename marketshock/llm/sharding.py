"""Shards of nearly equal bytes in which equal texts stay together.

The largest differencing method of Karmarkar and Karp starts with one partial
partition for each indivisible group: the group in one shard, nothing in the others.
It takes the two partial partitions with the largest spread and joins the fullest
shard of one with the emptiest of the other, and so on, until one partition is left.
Small groups are first bundled, so that the number of sizes to balance depends on
the number of shards and not on the corpus.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketshock.llm.common import read_table
from marketshock.session import materialize

#: Bundles of small groups for each shard.
BUNDLES = 1000
#: Rows of a shard that are numbered at once.
NUMBERED_ROWS = 200_000


def difference(sizes: list[int], shards: int) -> list[int]:
    """Shard of each group, given the groups' sizes."""
    nodes: list[tuple[int, int]] = [(-1, -1)] * len(sizes)  # first the groups, then joined sets of them
    heap = [(-size, k, [(0, -1)] * (shards - 1) + [(size, k)]) for k, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, k, fuller), (_, _, other) = heapq.heappop(heap), heapq.heappop(heap)
        slots = []
        for (a, left), (b, right) in zip(fuller, reversed(other)):
            if left >= 0 and right >= 0:
                nodes.append((left, right))
                slots.append((a + b, len(nodes) - 1))
            else:
                slots.append((a + b, max(left, right)))
        slots.sort()
        heapq.heappush(heap, (slots[0][0] - slots[-1][0], k, slots))
    shard = [0] * len(nodes)
    for number, (_, node) in enumerate(heap[0][2] if heap else []):
        if node >= 0:
            shard[node] = number
    for node in range(len(nodes) - 1, len(sizes) - 1, -1):
        for child in nodes[node]:
            shard[child] = shard[node]
    return shard[:len(sizes)]


def _assign_groups(groups: DataFrame, shards: int, fair: float) -> DataFrame:
    """Shard of every group: ``(h1, h2, part, shard)`` from ``(h1, h2, part, bytes)``.

    Groups of over twice a bundle's mean size, at most half as many as bundles, stand
    alone; the driver gets the size of each of them and of each bundle.
    """
    number = F.xxhash64("h1", "h2", "part")
    groups = materialize(groups.withColumn("bundle", F.when(F.col("bytes") > 2 * fair / BUNDLES, number)
                                           .otherwise(F.pmod(number, F.lit(shards * BUNDLES)))))
    sums = groups.groupBy("bundle").agg(F.sum("bytes").alias("bytes")).orderBy("bundle").toPandas()
    final = groups.sparkSession.createDataFrame(pa.table({
        "bundle": pa.array(sums.bundle, pa.int64()),
        "shard": pa.array(difference(sums.bytes.tolist(), shards), pa.int32())}))
    return groups.join(final, "bundle").select("h1", "h2", "part", "shard")


def _numbered(rows: DataFrame, count: int) -> DataFrame:
    """Add ``slot``: a gapless number from 0 within each shard, given out piece by piece."""
    pieces = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-count // NUMBERED_ROWS))
    rows = materialize(rows.withColumn("piece", F.pmod(F.xxhash64("doc_id"), F.lit(pieces)).cast("int")))
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("shard", "piece").count()
               .select("shard", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    inside = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("doc_id"))
    return (rows.withColumn("inside", inside).join(offsets, ["shard", "piece"])
            .withColumn("slot", F.col("offset") + F.col("inside") - 1).drop("piece", "inside", "offset"))


def balanced_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Shard and slot of every document: ``(doc_id, size, text_crc32, shard, slot)``.

    ``size`` is the text's UTF-8 bytes plus 8 for the id; a null text counts as empty.
    Documents with equal texts share a shard, unless together they outweigh a whole
    shard: such a group, of which there are fewer than shards, is dealt out in parts.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("h1"), F.xxhash64(F.lit("second hash"), text).alias("h2")))
    total = rows.agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).first()
    fair = (total["bytes"] or 0) / shards
    part = F.lit(0)
    for r in rows.groupBy("h1", "h2").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > fair).collect():
        own = (F.col("h1") == r.h1) & (F.col("h2") == r.h2)
        part = F.when(own, F.pmod(F.xxhash64("doc_id"), F.lit(int(64 * r.bytes / fair))).cast("int")).otherwise(part)
    rows = rows.withColumn("part", part)
    groups = rows.groupBy("h1", "h2", "part").agg(F.sum("size").alias("bytes"))
    placed = rows.join(_assign_groups(groups, shards, fair), ["h1", "h2", "part"])
    return _numbered(placed.select("doc_id", "size", "text_crc32", "shard"), total["rows"])


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table in 24 shards of nearly equal bytes."""
    found = balanced_shards(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
