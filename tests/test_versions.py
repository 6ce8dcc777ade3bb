"""Published tables, replaced exports and revisions of the study."""

from __future__ import annotations

import os

import pytest

from frames import assert_same_rows, duckdb_rows
from marketshock import jobs
from marketshock.plans import export
from marketshock.sources.versions import PublishedTable


def test_readers_switch_to_a_complete_version_only(spark, scratch_dir):
    table = PublishedTable(spark, f"{scratch_dir}/table")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.publish_table(spark.range(3))
    reader = table.read()

    def fails_half_way(folder):
        spark.range(100).write.parquet(folder)
        raise OSError("made up for the test: the disk is full")

    with pytest.raises(OSError):
        table.publish(fails_half_way)
    assert table.read().count() == 3
    table.publish_table(spark.range(5))
    assert PublishedTable(spark, f"{scratch_dir}/table/").read().count() == 5
    assert reader.count() == 3  # who began with the first version still finds it
    assert len(table.versions()) == 2


def test_second_export_replaces_the_first(spark, scratch_dir):
    labeled = spark.sql("""SELECT 'a;"b"' AS event_id, DATE'2024-01-02' AS event_date, DATE'2024-01-02' AS trading_date,
                           ' X ' AS ticker, '' AS event_type, CAST(NULL AS STRING) AS sentiment, 0.1D AS CAR_m1_p1,
                           'line\nbreak' AS impact_label""")
    first = export.export_labeled_events(labeled, f"{scratch_dir}/out")
    assert [tuple(r) for r in first.collect()] == [tuple(r) for r in labeled.collect()]
    export.export_labeled_events(labeled.withColumn("ticker", labeled.event_type), f"{scratch_dir}/out")
    assert [r.ticker for r in export.read_exported_events(spark, f"{scratch_dir}/out").collect()] == [""]


def test_revisions_after_every_load_change_nothing(spark, odd, scratch_dir):
    found = jobs.study_revisions(spark, odd, "2100-01-01 00:00:00", f"{scratch_dir}/study")
    assert found.where("label_changed OR NOT (old_car <=> new_car) OR NOT (old_label <=> new_label)").count() == 0
