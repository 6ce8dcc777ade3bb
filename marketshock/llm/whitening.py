"""Whitening of embeddings: projections on the main components of spread, each with unit variance.

Vectors are first rounded to whole numbers, so that equal ones can be grouped exactly. The
covariance is fitted on the distinct vectors, each weighted once or by its number of
rows: every task centres its vectors and multiplies them in one matrix product. Each distinct
vector is whitened once, and the results are joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketshock.llm.common import dense_rows, read_table
from marketshock.session import materialize

#: A vector with more than one row in so many is frequent; there are never more of them.
FREQUENT_ONE_IN = 1000
#: The rows of a frequent vector are spread over so many tasks.
SALTS = 64


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, x)`` with whole components ``floor(scale * c)``.

    Null vectors and those with null or non-finite components are left out. Shorter vectors
    are filled up with zeros.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = embeddings.where(finite).select("vec_id", "embedding")
    width = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale))
    padding = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("embedding"))
    return usable.select("vec_id", F.concat(whole, padding).alias("x"))


def covariance(vectors: DataFrame, column: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance (by number, not number less one) of number lists, weighted by the column ``weight``.

    Each task sends one matrix as cells, which Spark adds up.
    """
    total = vectors.agg(F.sum("weight")).first()[0]

    def cells(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        product = sum(parts)
        if np.ndim(product):
            yield pa.record_batch({"cell": np.arange(product.size), "part": product.ravel()})

    def summed(function) -> np.ndarray:
        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return cells(function(dense_rows(b[column], width), b["weight"].to_numpy()) for b in batches)

        out = np.zeros(width * width)
        found = vectors.select(column, "weight").mapInArrow(task, "cell long, part double").groupBy("cell")
        for cell, value in found.agg(F.sum("part")).collect():
            out[cell] = value
        return out / total

    mean = summed(lambda x, weight: weight @ x)[:width]
    return mean, summed(lambda x, weight: ((x - mean) * weight[:, None]).T @ (x - mean)).reshape(width, width)


def whiten(rows: DataFrame, components: int = 4, weigh_by_rows: bool = False) -> DataFrame:
    """Whitened values of every row: ``(vec_id, component, n, deviation, whitened, explained, identity_error)``.

    ``rows`` has ``(vec_id, x)`` with lists of whole numbers below 2 ** 53, all of one length. ``n`` is the sum
    of weights. ``deviation`` is the exact sum over dimensions of ``(n * x - total) ** 2``, null where
    no long can hold it. ``explained`` is the component's share of all variance. ``identity_error``
    is how far the covariance of the whitened values is from the identity. Components without
    variance have null instead of whitened values and do not count for the error. Repeated
    rows stay repeated; an empty table gives an empty result.
    """
    spark = rows.sparkSession
    weight = F.col("n_rows") if weigh_by_rows else F.lit(1).cast("long")
    distinct = materialize(rows.groupBy("x").agg(F.count("*").alias("n_rows")).withColumn("weight", weight))
    size = distinct.agg(F.sum("n_rows").alias("rows"), F.sum("weight").alias("n"), F.max(F.size("x")).alias("width")).first()
    if not size.width:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    n, width = size.n, size.width
    totals = np.zeros(width, dtype=np.int64)
    positions = distinct.select("weight", F.posexplode("x").alias("i", "c")).groupBy("i")
    for i, total in positions.agg(F.sum(F.col("c") * F.col("weight"))).collect():
        totals[i] = total

    mean, spread = covariance(distinct, "x", width)
    values, vectors = np.linalg.eigh(spread)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    varies = values > width * np.finfo(float).eps * max(np.trace(spread), 0.0)
    project = vectors[:, varies] / np.sqrt(values[varies])
    explained = values / np.trace(spread) if varies.any() else np.zeros(len(values))

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = dense_rows(batch["x"], width)
            gap = n * x.astype(np.int64) - totals
            too_large = ((float(n) * x - totals) ** 2).sum(axis=1) >= 2.0 ** 63
            yield pa.record_batch({"x": batch["x"], "n_rows": batch["n_rows"], "weight": batch["weight"],
                                   "deviation": pa.array((gap * gap).sum(axis=1), mask=too_large),
                                   "white": pa.array(list((x - mean) @ project), pa.list_(pa.float64()))})

    white = materialize(distinct.mapInArrow(
        whitened, "x array<long>, n_rows long, weight long, deviation long, white array<double>"))
    kept = int(varies.sum())
    error = np.abs(covariance(white, "white", kept)[1] - np.eye(kept)).max() if kept else 0.0
    parts = F.array(*[F.struct(F.lit(i + 1).alias("component"), F.get("white", F.lit(i)).alias("whitened"),
                               F.lit(float(share)).alias("explained")) for i, share in enumerate(explained)])
    return (_join_by_vector(rows, white, size.rows).select("vec_id", "deviation", F.inline(parts))
            .select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained",
                    F.lit(float(error)).alias("identity_error")))


def _join_by_vector(rows: DataFrame, white: DataFrame, total: int) -> DataFrame:
    """Add each row's results; the rows of frequent vectors are dealt to several tasks."""
    often = F.col("n_rows") * FREQUENT_ONE_IN > total
    frequent = F.broadcast(white.where(often).select("x", F.lit(True).alias("often")))
    own = F.pmod(F.xxhash64("vec_id"), F.lit(SALTS)).cast("int")
    dealt = rows.join(frequent, "x", "left").withColumn("salt", F.when(F.col("often"), own).otherwise(0)).drop("often")
    copies = F.explode(F.when(often, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0))))
    return dealt.join(white.withColumn("salt", copies).drop("n_rows", "weight"), ["x", "salt"])


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """First four whitened components of the whole ``embeddings`` table, fitted on its distinct vectors."""
    return whiten(materialize(whole_vectors(read_table(spark, data_dir, "embeddings"))))
