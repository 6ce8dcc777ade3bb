"""Published tables: folders whose readers switch to a new version at once.

Below the table's folder, ``versions/`` holds one folder for each attempt to write, and
``published/`` an empty marker for each complete one. A marker's name starts with a number
that grows with every publication, and readers take the version of the last marker. So a
new version counts only when all of it is written, a failed attempt changes nothing, and
nobody ever reads half of one version and half of another. Nothing is deleted: older versions stay
readable until their owner clears them away.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class PublishedTable:
    """A table of which one version after another is published below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _folder(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _markers(self) -> list[str]:
        files, folder = self._folder("published")
        return sorted(s.getPath().getName() for s in files.listStatus(folder)) if files.exists(folder) else []

    def _version(self, marker: str) -> str:
        return f"{self.path}/versions/{marker.partition('-')[2]}"

    def versions(self) -> list[str]:
        """Folders of all published versions, oldest first."""
        return [self._version(marker) for marker in self._markers()]

    def current(self) -> str:
        """Folder of the version that counts now."""
        markers = self._markers()
        if not markers:
            raise FileNotFoundError(f"nothing is published at {self.path}")
        return self._version(markers[-1])

    def publish(self, write: Callable[[str], None]) -> str:
        """Let ``write`` fill a new folder, then make it the current version; returns the folder.

        If ``write`` fails, its error is passed on and the current version stays.
        """
        name = uuid.uuid4().hex
        folder = f"{self.path}/versions/{name}"
        write(folder)
        markers = self._markers()
        number = int(markers[-1].partition("-")[0]) + 1 if markers else 1
        files, marker = self._folder(f"published/{number:012d}-{name}")
        if not files.createNewFile(marker):
            raise FileExistsError(marker.toString())
        return folder

    def publish_table(self, df: DataFrame) -> str:
        """Publish ``df`` as Parquet."""
        return self.publish(lambda folder: df.write.mode("errorifexists").parquet(folder))

    def read(self) -> DataFrame:
        """The current version of a table published as Parquet."""
        return self.spark.read.parquet(self.current())
