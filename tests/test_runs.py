"""The restartable study run and the delimited-text export."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from marketshock import jobs
from marketshock.plans.run import STAGES, StopAfterStage, StudyRun
from marketshock.sources.csv_files import read_csv, write_csv
from frames import assert_same_rows


def test_run_resumes_after_last_completed_table(spark, odd, scratch_dir):
    out = os.path.join(scratch_dir, "study")
    first = StudyRun(spark, odd, out, stop_after="return_panel")
    with pytest.raises(StopAfterStage):
        first.run()
    assert first.written == ["price_panel", "price_panel_skipped_lines", "return_panel"]

    second = StudyRun(spark, odd, out)
    result = second.run()
    assert second.skipped == ["price_panel", "price_panel_skipped_lines", "return_panel"]
    assert second.written == [s for s in STAGES if s not in second.skipped]

    expected = jobs.labeled_events(spark, odd).select(*result.columns)
    assert_same_rows([tuple(r) for r in result.collect()],
                     [tuple(r) for r in expected.collect()], tol=0, context="run")
    written_panel = second.table("price_panel")
    assert_same_rows([tuple(r) for r in written_panel.collect()],
                     [tuple(r) for r in jobs.price_panel(spark, odd).collect()], tol=0)

    third = StudyRun(spark, odd, out)
    third.run()
    assert third.written == []


def test_csv_round_trip_keeps_text_exactly(spark, scratch_dir):
    # Made-up rows for the test: delimiters, quotes, line breaks, padding,
    # and an empty string next to a null.
    rows = [
        ("a;1", dt.date(2024, 1, 2), None, " padded ", 'say "hi"', "", 0.1, "Low"),
        ("b", None, dt.date(2024, 1, 3), None, "two\nlines", None, None, "High"),
        ("c", dt.date(1999, 12, 31), dt.date(1999, 12, 31), "X", "é ü", "  ", -1e-17, "Medium"),
    ]
    schema = ("event_id string, event_date date, trading_date date, ticker string, "
              "event_type string, sentiment string, CAR_m1_p1 double, impact_label string")
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch_dir, "export")
    write_csv(df, path, sep=";")
    with pytest.raises(Exception):
        write_csv(df, path, sep=";")  # existing output is never replaced
    back = read_csv(spark, path, schema, sep=";")
    assert_same_rows([tuple(r) for r in back.collect()], rows, tol=0, context="csv")


def test_labeled_events_export_reads_back(spark, odd, scratch_dir):
    path = os.path.join(scratch_dir, "labeled_csv")
    back = jobs.export_labeled_events_csv(spark, odd, path)
    expected = jobs.labeled_events(spark, odd).select(*back.columns)
    assert_same_rows([tuple(r) for r in back.collect()],
                     [tuple(r) for r in expected.collect()], tol=0, context="export")
