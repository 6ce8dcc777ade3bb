"""Which folder a stream continues in.

A file stream never reads a file name twice. That is right while files are only added, but a file
rewritten under its old name would be missed. So each run notes size and time of the files it finds,
and when one of them has changed, the stream begins anew in another folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketshock.session import materialize
from marketshock.sources.versions import PublishedTable


def found_files(spark: SparkSession, path: str, may_grow: bool) -> DataFrame:
    """Path, size and time of the files at ``path``; their content is not read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            .select("path", "length", "modificationTime", F.lit(may_grow).alias("may_grow")))


def stream_folder(spark: SparkSession, base: str, source: str, fixed: Sequence[str] = ()) -> str:
    """Folder below ``base`` for a stream that reads ``source``.

    It stays the same while files are only added to ``source``. A changed file, or any new one at the
    paths in ``fixed`` (tables that the stream joins as a whole), leads to a new, empty folder. Files that
    are gone do not count: what they brought in stays.
    """
    files = materialize(reduce(DataFrame.union, [found_files(spark, source, True),
                                                 *[found_files(spark, path, False) for path in fixed]]))
    notes = PublishedTable(spark, f"{base}/files_seen")
    folder = None
    if notes.versions():
        seen = notes.read()
        other = (F.col("old.length") != F.col("new.length")) | (F.col("old.modificationTime") != F.col("new.modificationTime"))
        pairs = files.alias("new").join(seen.alias("old"), "path", "left")
        unseen = F.col("old.length").isNull()
        if not pairs.where(other | unseen).isEmpty():
            restart = not pairs.where(other | (unseen & ~F.col("new.may_grow"))).isEmpty()
            folder = None if restart else seen.first().folder
        elif (same := seen.first()) is not None:
            return f"{base}/{same.folder}"
    folder = folder or uuid.uuid4().hex
    notes.publish_table(files.withColumn("folder", F.lit(folder)))
    return f"{base}/{folder}"
