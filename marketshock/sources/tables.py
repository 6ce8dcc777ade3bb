"""Readers for the study's input tables stored as Parquet.

Every reader declares its schema, so no inference pass runs over the data and
Parquet column pruning and filter pushdown apply from the first projection.
A table ``name`` lives at ``<data_dir>/<name>.parquet`` (a file or a folder of
part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketshock import schemas

_SCHEMAS = {
    "quotes": schemas.QUOTES,
    "quote_lines": schemas.QUOTE_LINES,
    "listings": schemas.LISTINGS,
    "game_events": schemas.GAME_EVENTS,
    "title_sales": schemas.TITLE_SALES,
    "title_links": schemas.TITLE_LINKS,
    "release_stats": schemas.RELEASE_STATS,
    "index_closes": schemas.INDEX_CLOSES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    reader = spark.read
    schema = _SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


class StudyTables:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in _SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
