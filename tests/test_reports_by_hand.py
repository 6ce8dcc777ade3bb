"""Reports on small made-up tables whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt

from marketshock import schemas
from marketshock.plans import impact, reports
from marketshock.sources import quotes as qs

D = dt.date


def test_missing_quote_days(spark):
    # The market trades on 2, 3, 4, 5 and 8 January; AAA spans 2 to 8 and lacks the 4th and 5th.
    days = [("^GIX", d) for d in (2, 3, 4, 5, 8)] + [("AAA", d) for d in (2, 3, 8)] + [("BBB", d) for d in (3, 4)]
    panel = spark.createDataFrame([(t, D(2024, 1, d)) for t, d in days], "ticker string, date date")
    found = {r.ticker: r.asDict() for r in reports.missing_quote_days(panel).collect()}
    missing = {t: next(v for k, v in r.items() if "missing" in k) for t, r in found.items()}
    assert missing["AAA"] == 2 and missing.get("BBB", 0) == 0


def test_restatements(spark):
    def row(batch: int, month: int, close: float, day: int = 2) -> dict:
        return {"batch_id": batch, "loaded_at": dt.datetime(2024, month, 1), "symbol": "AAA",
                "trade_date": D(2024, 1, day), "adj_close": close}

    quotes = spark.createDataFrame(
        [row(1, 2, 10.0), row(1, 2, 10.0), row(2, 3, 11.0), row(3, 4, 12.0), row(1, 2, 7.0, day=3)], schemas.QUOTES)
    listings = spark.createDataFrame([], schemas.LISTINGS)
    (found,) = [tuple(r) for r in qs.restatements(quotes, listings).collect()]
    assert D(2024, 1, 2) in found and 10.0 in found and 12.0 in found and 11.0 not in found


def test_overlapping_and_expected_events(spark):
    rows = [("a", "T", D(2024, 1, 2), "Release", 0.1), ("b", "T", D(2024, 1, 4), "release!", 0.3),
            ("c", "T", D(2024, 1, 4), "Delay", 0.5), ("d", "T", D(2024, 1, 9), "Release", 0.7),
            ("e", "U", D(2024, 1, 4), "Release", None), ("f", "T", None, "Release", None)]
    labeled = spark.createDataFrame(
        rows, "event_id string, ticker string, trading_date date, event_type string, CAR_m1_p1 double")
    overlaps = {r.event_id: (r.n_overlapping, r.n_same_day) for r in impact.confounded_events(labeled).collect()}
    assert overlaps == {"a": (2, 0), "b": (2, 1), "c": (2, 1)}
    expected = impact.expected_event_impact(labeled)
    found = {r.event_id: (r.n_past, r.expected_car) for r in expected.collect()}
    assert found == {"a": (0, None), "b": (1, 0.1), "c": (0, None), "d": (3, 0.2), "e": (1, 0.1)}
    errors = impact.expectation_errors(expected).first()
    assert (errors.n_events, round(errors.mse_expected, 6), round(errors.mse_zero, 6)) == (2, 0.145, 0.29)


def test_placebo_ranks_each_day_once(spark):
    from marketshock.plans import impact

    rows = [("A", f"2024-01-{day:02d}", ar) for day, ar in ((1, 0.1), (4, -0.3), (7, None), (10, 0.2), (13, -0.2))]
    panel = spark.createDataFrame([*rows, (None, "2024-01-04", 9.0)], "ticker string, date string, AR double")
    panel = panel.selectExpr("ticker", "to_date(date) AS date", "AR")
    labeled = spark.createDataFrame(
        [("a", "A", "2024-01-10", 0.2), ("b", "A", "2024-01-10", 0.2), ("c", "A", "2024-01-07", 0.0),
         ("d", "A", None, None), ("e", None, "2024-01-04", None)],
        "event_id string, ticker string, day string, CAR_m1_p1 double").selectExpr("*", "to_date(day) AS trading_date")
    found = impact.event_placebo_test(labeled, panel)
    assert [tuple(r) for r in found.orderBy("event_id").select("event_id", "n_days", "n_as_large", "p_value").collect()] == [
        ("a", 4, 2, 0.6), ("b", 4, 2, 0.6), ("c", 4, 4, 1.0)]
    # A frame that starts at the largest value grows row by row; one that ends at the largest is added up anew for each row.
    assert "RangeFrame, unboundedpreceding$()" in found._jdf.queryExecution().executedPlan().toString()
