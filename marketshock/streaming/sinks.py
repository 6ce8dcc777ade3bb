"""Append-only Parquet logs that micro-batches upsert into.

No table format with ``MERGE`` is assumed, and no file is ever rewritten or
deleted. An upsert appends the rows it changes, tagged with the number of the
micro-batch that wrote them (``_version``), to a Parquet table partitioned by
a coarse column (trading year, event-id bucket). The current table is the
latest version of each key: one hash aggregate over the log that combines
map-side (``current_rows``), reading only the partitions asked for.

A micro-batch compares its rows with the table as it stood before its own
version, so a micro-batch replayed after a failure appends the same rows
again, which the latest-version rule reads as one: replays change nothing.

The log grows with every change. ``compact`` publishes the current rows up to the last
micro-batch as a table of their own beside the log. From then on readers take that table and
only the log's rows from that micro-batch on; Parquet's statistics keep them from reading older files.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketshock.operators.latest import latest_per_key
from marketshock.session import materialize
from marketshock.sources.versions import PublishedTable

#: Column of a log that holds the micro-batch number that wrote the row.
VERSION = "_version"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source can watch.

    The source watches folders; a single file is watched through a glob that
    matches exactly that file.
    """
    fs, p = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def partition_values(df: DataFrame, column: str) -> list:
    """Distinct values of a partition column in a micro-batch (years or hash buckets)."""
    return [r[0] for r in df.select(column).distinct().collect()]


def append_rows(df: DataFrame, path: str, partition_column: str, version: int) -> None:
    """Append ``df`` to the log at ``path``, tagged with ``version``."""
    (df.withColumn(VERSION, F.lit(version).cast("long"))
     .write.mode("append").partitionBy(partition_column).parquet(path))


def _compacted(spark: SparkSession, path: str) -> tuple[DataFrame | None, int]:
    """The compacted rows of the log at ``path``, and the first version that is not among them."""
    table = PublishedTable(spark, f"{path}_compacted")
    if not table.versions():
        return None, 0
    folder = table.current()
    return spark.read.parquet(f"{folder}/rows"), spark.read.parquet(f"{folder}/end").first().end


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """All rows that can still be the latest of their key: the compacted ones and the log's newer ones."""
    log = spark.read.parquet(path)
    rows, end = _compacted(spark, path)
    return log if rows is None else rows.unionByName(log.where(F.col(VERSION) >= end))


def compact(spark: SparkSession, path: str, keys: Sequence[str], partition_column: str, every: int = 1) -> bool:
    """Publish the latest row of each key as the start of the log at ``path``; tells whether it did.

    Nothing happens until ``every`` micro-batches have come since the last time. The newest
    micro-batch in the log stays out, as it may still be written or be replayed, so a running
    stream need not stop. Readers that have begun go on with the files they know.
    """
    if not path_exists(spark, path):
        return False
    newest = spark.read.parquet(path).agg(F.max(VERSION)).first()[0]
    if newest is None or newest - _compacted(spark, path)[1] < every:
        return False
    log = read_log(spark, path).where(F.col(VERSION) < newest)
    values = [c for c in log.columns if c not in keys]
    # Rebalancing gives each partition few files and splits those too large for one task.
    rows = latest_per_key(log, keys, [VERSION], values=values).hint("rebalance", partition_column)

    def write(folder: str) -> None:
        rows.write.partitionBy(partition_column).parquet(f"{folder}/rows")
        spark.range(1).select(F.lit(newest).alias("end")).write.parquet(f"{folder}/end")

    PublishedTable(spark, f"{path}_compacted").publish(write)
    return True


def current_rows(spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str],
                 where: Column | None = None,
                 before_version: int | None = None) -> DataFrame | None:
    """Latest version of each key in the log at ``path``, as ``columns``.

    ``where`` restricts the log (a condition on the partition column prunes
    partitions); ``before_version`` ignores rows written by that micro-batch or
    later. ``None`` when the log does not exist yet.
    """
    if not path_exists(spark, path):
        return None
    log = read_log(spark, path)
    if where is not None:
        log = log.where(where)
    if before_version is not None:
        log = log.where(F.col(VERSION) < before_version)
    values = [c for c in columns if c not in keys]
    return latest_per_key(log, keys, [VERSION], values=values).select(*columns)


def changed_rows(new: DataFrame, old: DataFrame | None) -> DataFrame:
    """Rows of ``new`` without an equal row in ``old`` (nulls compare equal)."""
    if old is None:
        return new
    columns = new.columns
    prior = old.select(*[F.col(c).alias(f"_old_{c}") for c in columns])
    same = reduce(lambda a, b: a & b,
                  [F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in columns])
    return new.join(prior, same, "left_anti")


def upsert(spark: SparkSession, updates: DataFrame, path: str, keys: Sequence[str],
           order_by: Sequence[str], partition_column: str, version: int) -> DataFrame:
    """Merge ``updates`` into the log at ``path``; return the rows that changed.

    ``updates`` carries the table's columns, the partition column included.
    Per key the row with the greatest ``order_by`` tuple wins, among the
    current rows and the updates alike, so an old record delivered again never
    replaces a newer one. The changed rows are checkpointed before they are
    appended, so the log is never read while it is written.
    """
    columns = updates.columns
    touched = partition_values(updates, partition_column)
    if not touched:
        return updates.limit(0)
    current = current_rows(spark, path, keys, columns, F.col(partition_column).isin(touched),
                           before_version=version)
    merged = updates if current is None else current.unionByName(updates)
    merged = latest_per_key(merged, keys, order_by).select(*columns)
    changed = materialize(changed_rows(merged, current))
    append_rows(changed, path, partition_column, version)
    return changed
