"""Exports of the study: labeled events as text, and versions of the study to compare."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketshock.sources.csv_files import read_csv, write_csv
from marketshock.sources.versions import PublishedTable

EXPORT_COLUMNS = ["event_id", "event_date", "trading_date", "ticker", "event_type", "sentiment",
                  "CAR_m1_p1", "impact_label"]
EXPORT_SCHEMA = ("event_id string, event_date date, trading_date date, ticker string, "
                 "event_type string, sentiment string, CAR_m1_p1 double, impact_label string")


def export_labeled_events(labeled: DataFrame, path: str, sep: str = ";") -> DataFrame:
    """Publish the export columns of labeled events as text at ``path`` and return the files read back.

    An earlier export at ``path`` is replaced for all readers as soon as the new one is complete.
    Text keeps its spaces, delimiters, quotes and line breaks; null and the empty string
    stay distinct.
    """
    folder = PublishedTable(labeled.sparkSession, path).publish(
        lambda folder: write_csv(labeled.select(*EXPORT_COLUMNS), folder, sep=sep))
    return read_csv(labeled.sparkSession, folder, EXPORT_SCHEMA, sep=sep)


def read_exported_events(spark, path: str, sep: str = ";") -> DataFrame:
    """The latest export of labeled events at ``path``."""
    return read_csv(spark, PublishedTable(spark, path).current(), EXPORT_SCHEMA, sep=sep)


def revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """What changed between two versions of the labeled events, for each event of the newer one."""
    before = old.select("event_id", F.col("CAR_m1_p1").alias("old_car"), F.col("impact_label").alias("old_label"))
    after = new.select("event_id", F.col("CAR_m1_p1").alias("new_car"), F.col("impact_label").alias("new_label"))
    changed = F.coalesce(F.col("old_label") != F.col("new_label"), F.lit(False))
    return after.join(before, "event_id", "left").select(
        "event_id", "old_car", "new_car", "old_label", "new_label", changed.alias("label_changed"))
