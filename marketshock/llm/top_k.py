"""Exact top-k search by inner product, with the three-phase uniform threshold method.

The vectors' components are split into segments, and each task knows the scores of one
segment only. First, every task lists its best partial scores; the true scores of
the vectors in those lists give a cutoff that at least k vectors reach. A vector
that reaches it must have a partial score of at least the cutoff over the number of
segments in one of them, so second, the tasks send only such entries. Third, the
vectors whose entries still allow the cutoff are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketshock.llm.common import dense_rows, read_table
from marketshock.session import materialize

#: Vectors and queries that meet in one task at a time.
SLICE_ROWS, BLOCK_QUERIES = 4096, 1024
#: Listed entries of a query whose true scores set its cutoff, for each result asked for.
LISTED = 10
ENTRY = "query_id long, vec_id long, partial double"


def whole_components(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, v)`` with components ``floor(scale * x)``; incomplete and non-finite vectors are left out."""
    x = F.transform("embedding", lambda c: c.cast("double"))
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return embeddings.where(F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform(x, lambda c: F.floor(c * scale).cast("double")).alias("v"))


def first_of_equal(vectors: DataFrame, count: int) -> DataFrame:
    """At most ``count`` rows of equal vectors, those with the smallest ids: no other can be a result."""
    rank = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    return vectors.withColumn("rank", rank).where(F.col("rank") <= count).drop("rank")


def _partial_scores(rows: pa.Table, queries: pa.Table, width: int) -> np.ndarray:
    """Scores of one segment, queries by rows; a query's own row gets minus infinity."""
    scores = dense_rows(queries["part"], width) @ dense_rows(rows["part"], width).T
    scores[queries["query_id"].to_numpy()[:, None] == rows["vec_id"].to_numpy()] = -np.inf
    return scores


def _entries(rows: pa.Table, queries: pa.Table, scores: np.ndarray, q: np.ndarray, r: np.ndarray) -> pa.Table:
    real = np.isfinite(scores[q, r])
    q, r = q[real], r[real]
    return pa.table({"query_id": queries["query_id"].to_numpy()[q], "vec_id": rows["vec_id"].to_numpy()[r],
                     "partial": scores[q, r]})


def _best(scores: DataFrame, group: list[str], score: str, k: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(score), "vec_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _exact(pairs: DataFrame, vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """Add the full inner product to ``(query_id, vec_id)`` pairs; missing components count as zero."""
    product = F.zip_with("q", "v", lambda a, b: F.coalesce(a * b, F.lit(0.0)))
    total = F.aggregate(product, F.lit(0.0), lambda s, x: s + x)
    return (pairs.join(vectors, "vec_id").join(queries.select("query_id", F.col("v").alias("q")), "query_id")
            .withColumn("score", total).drop("q", "v"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, segments: int = 2) -> DataFrame:
    """The ``k`` highest inner products of every query: ``(query_id, rank, vec_id, score)``.

    ``vectors`` has ``(vec_id, v)``, ``queries`` has ``(query_id, v)``, with whole numbers as
    components; scores are exact below 2 ** 53. Ties go to the smaller ``vec_id``. A vector is
    no result of the query that has its id. With fewer than ``k`` others, all are returned.
    Rows that repeat an id and its vector count once.
    """
    vectors, queries = materialize(first_of_equal(vectors.distinct(), k + 1)), materialize(queries.distinct())
    size = vectors.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("width")).first()
    slices, blocks = -(-size.n // SLICE_ROWS) or 1, -(-queries.count() // BLOCK_QUERIES) or 1
    width = -(-(size.width or 1) // segments) or 1
    keys = ["segment", "slice", "block"]

    def dealt(df: DataFrame, slice_: Column, block: Column) -> DataFrame:
        """A row for each segment and each task that needs it."""
        parts = F.array(*[F.struct(F.lit(s).alias("segment"), F.slice("v", s * width + 1, width).alias("part"))
                          for s in range(segments)])
        return (df.withColumn("slice", slice_).withColumn("block", block)
                .select("*", F.inline(parts)).drop("v"))

    def place(column: str, count: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(count)).cast("int")

    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    rows = dealt(vectors, place("vec_id", slices), every(blocks)).groupBy(*keys)
    asked = lambda df: dealt(df, every(slices), place("query_id", blocks)).groupBy(*keys)

    def local_lists(rows: pa.Table, queries: pa.Table) -> pa.Table:
        scores = _partial_scores(rows, queries, width)
        count = min(max(k, -(-LISTED * k // (slices * segments))), scores.shape[1])
        best = np.argpartition(-scores, count - 1, axis=1)[:, :count] if scores.size else np.zeros((0, 0), int)
        return _entries(rows, queries, scores, np.repeat(np.arange(len(best)), best.shape[1]), best.ravel())

    def sufficient(rows: pa.Table, queries: pa.Table) -> pa.Table:
        scores = _partial_scores(rows, queries, width)
        return _entries(rows, queries, scores, *np.nonzero(scores >= queries["cutoff"].to_numpy()[:, None] / segments))

    listed = _best(rows.cogroup(asked(queries)).applyInArrow(local_lists, ENTRY), ["query_id"], "partial", LISTED * k)
    known = _best(_exact(listed.select("query_id", "vec_id").distinct(), vectors, queries), ["query_id"], "score", k)
    cutoffs = known.where(F.col("rank") == k).select("query_id", F.col("score").alias("cutoff"))
    lowest = F.lit(float("-inf"))  # for queries with fewer listed vectors than k
    queries = materialize(queries.join(cutoffs, "query_id", "left").withColumn("cutoff", F.coalesce("cutoff", lowest)))

    sent = rows.cogroup(asked(queries)).applyInArrow(sufficient, ENTRY)
    unseen = (segments - F.count("*")) * F.first("cutoff") / segments
    possible = (sent.join(queries.select("query_id", "cutoff"), "query_id").groupBy("query_id", "vec_id")
                .agg((F.sum("partial") + F.when(F.count("*") < segments, unseen).otherwise(0.0)).alias("most"),
                     F.first("cutoff").alias("cutoff"))
                .where(F.col("most") >= F.col("cutoff")).select("query_id", "vec_id"))
    return (_best(_exact(possible, vectors, queries), ["query_id"], "score", k)
            .select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best matches of every fiftieth vector among the whole ``embeddings`` table."""
    vectors = whole_components(read_table(spark, data_dir, "embeddings"))
    queries = vectors.where("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id")
    return top_k(vectors, queries)
