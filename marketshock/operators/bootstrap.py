"""Bootstrap intervals of group means in one pass over the data.

Every row takes part in each resample with a weight drawn from a Poisson distribution, which
stands for how often it is drawn. The weights come from a hash of the row's key, and weighted sums
are whole numbers, so neither order nor partitioning of the rows changes the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Values are summed as multiples of this fraction of one.
FRACTION = 2 ** 40
#: Chance that a row is drawn at most 0, 1, 2, ... times.
DRAWN_AT_MOST = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(18)])


def mean_interval(rows: DataFrame, group: str, key: str, value: str, level: float = 0.95,
                  resamples: int = 4000, seed: int = 0) -> DataFrame:
    """Mean of ``value`` per group, and the interval ``lo`` to ``hi`` that holds ``level`` of the resampled means.

    Null values are left out, and groups without any other. Rows need a ``key`` of their own within the
    group: those with equal keys are drawn together. Each task sends one sum per group and resample.
    """
    known = rows.where(F.col(value).isNotNull() & ~F.isnan(value))
    hashed = F.xxhash64(F.lit(seed), F.col(key).cast("string"))

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            whole = np.round(batch["value"].to_numpy() * FRACTION)
            for name, chance, high, low in zip(batch["group"].to_pylist(), batch["chance"].to_numpy(),
                                               (whole // 2 ** 32).astype(np.int64), (whole % 2 ** 32).astype(np.int64)):
                random = np.random.Generator(np.random.Philox(key=int(chance) % 2 ** 64))
                drawn = np.searchsorted(DRAWN_AT_MOST, random.random(resamples)).astype(np.int64)
                total = sums.setdefault(name, np.zeros((3, resamples), dtype=np.int64))
                total += drawn * np.array([[1], [high], [low]])
        for name, (drawn, high, low) in sums.items():
            yield pa.record_batch({"group": pa.array([name] * resamples, pa.string()), "resample": np.arange(resamples),
                                   "drawn": drawn, "high": high, "low": low})

    sums = (known.select(F.col(group).cast("string").alias("group"), F.col(value).cast("double").alias("value"),
                         hashed.alias("chance"))
            .mapInArrow(resample, "group string, resample long, drawn long, high long, low long")
            .groupBy("group", "resample").agg(*[F.sum(c).alias(c) for c in ("drawn", "high", "low")]))
    mean = (F.col("high") * float(2 ** 32) + F.col("low")) / FRACTION / F.nullif("drawn", F.lit(0))
    tail = (1 - level) / 2
    ends = sums.groupBy("group").agg(F.percentile(mean, [tail, 1 - tail]).alias("ends"))
    values = known.groupBy(F.col(group).cast("string").alias("group")).agg(
        F.count("*").alias("n"), F.avg(value).alias("mean"), F.min(value).alias("least"), F.max(value).alias("most"))

    def within(end: int):
        return F.greatest("least", F.least("most", F.coalesce(F.col("ends")[end], F.col("mean"))))

    return values.join(ends, "group").select(
        F.col("group").alias(group), "n", "mean", within(0).alias("lo"), within(1).alias("hi"))
