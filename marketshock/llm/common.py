"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SPAN = 1 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` below ``data_dir`` with any reader path Spark knows."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def key_bucket(key: Column, buckets: int) -> Column:
    """``crc32`` of the key written as text, modulo ``buckets``: a split that any tool can repeat."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % buckets


def bounded_sample(df: DataFrame, key: str, rows: int, seed: int = 0) -> DataFrame:
    """About ``rows`` rows of ``df``, the same ones on every run, or all of a smaller table.

    Rows are picked by a hash of ``key``, so neither order nor partitioning matters
    and nothing is shuffled. Only model fitting uses this; scoring reads every row.
    """
    total = df.count()
    if total <= rows:
        return df
    share = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(_SPAN))
    return df.where(share < int(_SPAN * rows / total))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file in ``folder`` (default: ``$TOKENIZER_DIR``).

    It is read where the job is planned and travels to the tasks with their function.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def dense_rows(values: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Number lists as the rows of a matrix in double precision, shorter ones filled up with zeros."""
    lists = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    out = np.zeros((len(lists), width))
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out
