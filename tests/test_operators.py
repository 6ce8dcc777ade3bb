"""Operators and column functions on small rows built by the tests, odd cases included."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from marketshock.functions.classify import classify_event_type, impact_label
from marketshock.functions.dates import parse_day_month_year, parse_dayfirst_date
from marketshock.functions.text import clean_flag, contains_flag, label_code, strip_space
from marketshock.operators.asof import asof_join_days
from marketshock.operators.latest import latest_per_key, merge_latest
from marketshock.operators.regression import market_model
from marketshock.operators.stats import describe, exact_quantiles
from marketshock.operators.windows import simple_returns
from marketshock.plans.prices import price_panel_wide
from marketshock.plans.study import labeled_events

D = dt.date


def test_returns_fill_forward(spark):
    prices = [None, 10.0, None, 11.0, 0.0, 5.0]
    rows = [("A", D(2024, 1, i + 1), p) for i, p in enumerate(prices)]
    df = spark.createDataFrame(rows, "ticker string, date date, adj_close double")
    out = simple_returns(df, "ticker", "date", "adj_close").orderBy("date").collect()
    got = [r["return"] for r in out]
    assert got[0] is None and got[1] is None
    assert got[2] == 0.0
    assert math.isclose(got[3], 0.1)
    assert got[4] == -1.0
    assert got[5] is None  # previous price 0: no return instead of infinity


def test_market_model_skips_incomplete_pairs(spark):
    rows = [("T", 1.0, 1.0), ("T", 2.0, 3.0), ("T", 9.0, None), ("T", None, 7.0)]
    df = spark.createDataFrame(rows, "ticker string, market_return double, return double")
    r = market_model(df).first()
    assert math.isclose(r.alpha, -1.0) and math.isclose(r.beta, 2.0)


def test_market_model_constant_market_return(spark):
    rows = [("T", 0.5, 1.0), ("T", 0.5, 3.0), ("U", 0.2, 1.0), ("V", None, 1.0)]
    df = spark.createDataFrame(rows, "ticker string, market_return double, return double")
    got = {r.ticker: (r.alpha, r.beta) for r in market_model(df).collect()}
    assert math.isclose(got["T"][0], 1.6) and math.isclose(got["T"][1], 0.8)
    # One observation: minimum-norm answer alpha = y / (1 + c^2), beta = c * alpha.
    assert math.isclose(got["U"][0], 1.0 / 1.04) and math.isclose(got["U"][1], 0.2 / 1.04)
    assert got["V"] == (None, None)


@pytest.mark.parametrize("max_broadcast_keys", [1_000_000, 0])
def test_asof_takes_latest_day_and_keeps_nulls(spark, max_broadcast_keys):
    # 0 keys forces the shuffle-join path for the span table; both paths must agree.
    right = spark.createDataFrame(
        [("A", D(2024, 1, 1), 2.0), ("A", D(2024, 1, 2), None), ("A", D(2024, 1, 5), 7.0)],
        "k string, day date, v double")
    left = spark.createDataFrame(
        [("e0", "A", D(2023, 12, 31)), ("e1", "A", D(2024, 1, 1)), ("e2", "A", D(2024, 1, 2)),
         ("e3", "A", D(2024, 1, 4)), ("e4", "A", D(2025, 6, 1)), ("e5", "A", None),
         ("e6", "B", D(2024, 1, 3)), ("e7", None, D(2024, 1, 3))],
        "id string, k string, d date")
    out = {r.id: (r.matched, r.v) for r in
           asof_join_days(left, right, "k", "d", "day", ["v"], "matched",
                          max_broadcast_keys=max_broadcast_keys).collect()}
    assert out["e0"] == (None, None)
    assert out["e1"] == (D(2024, 1, 1), 2.0)
    assert out["e2"] == (D(2024, 1, 2), None)
    assert out["e3"] == (D(2024, 1, 2), None)
    assert out["e4"] == (D(2024, 1, 5), 7.0)
    assert out["e5"] == (None, None)
    assert out["e6"] == (None, None)
    assert out["e7"] == (None, None)
    assert len(out) == 8


def test_broadcast_if_small_counts_before_hinting(spark):
    from marketshock.operators.broadcast import broadcast_if_small

    df = spark.range(5)
    plan = broadcast_if_small(df, 5)._jdf.queryExecution().logical().toString()
    assert "broadcast" in plan.lower()
    plan = broadcast_if_small(df, 4)._jdf.queryExecution().logical().toString()
    assert "broadcast" not in plan.lower()


AR_ROWS = [(D(2024, 1, 3), 0.010), (D(2024, 1, 4), -0.020), (D(2024, 1, 5), 0.035),
           (D(2024, 1, 8), 0.004), (D(2024, 1, 9), None), (D(2024, 1, 10), 0.050)]

EXPECTED = {
    "e1": (D(2024, 1, 4), -0.020, 0.025, 0.029, 0.015, 0.015, 0.019, "Medium"),
    "e2": (D(2024, 1, 5), 0.035, 0.015, 0.079, 0.035, 0.039, 0.089, "Medium"),
    "e3": (D(2024, 1, 5), 0.035, 0.015, 0.079, 0.035, 0.039, 0.089, "Medium"),
    "e4": (D(2024, 1, 8), 0.004, 0.004, 0.079, 0.004, 0.054, 0.054, "Low"),
    "e5": (D(2024, 1, 9), None, 0.054, 0.069, 0.050, 0.050, 0.050, "High"),
    "e6": (D(2024, 1, 10), 0.050, 0.050, 0.089, 0.050, 0.050, 0.050, "High"),
    "e7": (None, None, None, None, 0.0, 0.0, 0.0, "Low"),
    "e8": (None, None, None, None, 0.0, 0.0, 0.0, "Low"),
}


def test_car_windows_and_labels(spark):
    panel = spark.createDataFrame(
        [(d, "AAA", 100.0, 0.0, 0.0, 0.0, ar) for d, ar in AR_ROWS],
        "date date, ticker string, adj_close double, return double, market_return double, "
        "expected_return double, AR double")
    events = spark.createDataFrame(
        [("e1", "AAA", D(2024, 1, 4)), ("e2", "AAA", D(2024, 1, 7)), ("e3", "AAA", D(2024, 1, 7)),
         ("e4", "AAA", D(2024, 1, 8)), ("e5", "AAA", D(2024, 1, 9)), ("e6", "AAA", D(2024, 6, 1)),
         ("e7", "AAA", D(2024, 1, 2)), ("e8", "ZZZ", D(2024, 1, 5))],
        "event_id string, ticker string, event_date date")
    for c in ["publisher", "studio", "is_flagship_studio", "game", "franchise", "event_type",
              "sentiment", "impact_expectation_manual", "source_url", "notes"]:
        events = events.withColumn(c, F.lit(None).cast("string"))
    out = {r.event_id: r for r in labeled_events(events, panel).collect()}
    assert len(out) == 8
    cols = ["trading_date", "AR_event", "CAR_m1_p1", "CAR_m5_p5", "CAR_0_1", "CAR_0_3",
            "CAR_0_5", "impact_label"]
    for eid, want in EXPECTED.items():
        got = [out[eid][c] for c in cols]
        for g, w in zip(got, want):
            if isinstance(w, float):
                assert g is not None and abs(g - w) < 1e-12, (eid, got, want)
            else:
                assert g == w, (eid, got, want)


def test_latest_per_key_is_order_free_and_idempotent(spark):
    rows = [("k", 1, 10, 1.0), ("k", 2, 11, None), ("k", 2, 10, 5.0), ("j", 1, 1, 3.0)]
    df = spark.createDataFrame(rows, "key string, t int, b int, v double")
    a = {r.key: r.v for r in latest_per_key(df, ["key"], ["t", "b"]).collect()}
    assert a == {"k": None, "j": 3.0}  # the latest record wins even with a null value
    twice = merge_latest(df, df, ["key"], ["t", "b"])
    assert {r.key: r.v for r in twice.collect()} == a
    reordered = merge_latest(df.where("t = 2"), df.where("t = 1"), ["key"], ["t", "b"])
    assert {r.key: r.v for r in reordered.collect()} == a


def test_pivot_keeps_non_null_prices(spark):
    rows = [(D(2024, 1, 1), "a", None), (D(2024, 1, 1), "a", 2.0), (D(2024, 1, 2), "a", None),
            (D(2024, 1, 1), "b", None)]
    df = spark.createDataFrame(rows, "date date, ticker string, adj_close double")
    out = price_panel_wide(df)
    assert out.columns == ["date", "a"]
    assert [tuple(r) for r in out.collect()] == [(D(2024, 1, 1), 2.0)]


def test_dayfirst_dates(spark):
    vals = ["02.11.11", "01.02.99", "31.02.20", "x", " 9.3.2014 ", "2019-07-04", "00.00.00",
            "TBA", "Q3 2019", "", None, "5.3.68", "5.3.69"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(parse_dayfirst_date("s")).collect()]
    assert got == [D(2011, 11, 2), D(1999, 2, 1), None, None, D(2014, 3, 9), D(2019, 7, 4),
                   None, None, None, None, None, D(2068, 3, 5), D(1969, 3, 5)]


def test_release_dates(spark):
    vals = ["05 Mar 98", "5 Mar 68", "05 Mar 69", "17th Sep 13", "Mar 2019", "TBA", None,
            "31 Feb 13"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(F.year(parse_day_month_year("s"))).collect()]
    assert got == [1998, 2068, 1969, None, None, None, None, None]


def test_impact_label_thresholds(spark):
    vals = [0.01, 0.03, -0.031, None, float("nan"), 0.0101]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(impact_label("x")).collect()]
    assert got == ["Low", "Medium", "High", "Low", "Low", "Medium"]


def test_flags_and_label_codes(spark):
    df = spark.createDataFrame([("1",), (" ",), (None,), ("1.0",), ("0",), ("",)], "f string")
    assert [r[0] for r in df.select(clean_flag("f")).collect()] == [1, 0, 0, 1, 0, 0]
    assert [r[0] for r in df.select(contains_flag("f")).collect()] == [
        True, False, False, True, False, False]
    bad = spark.createDataFrame([("yes",)], "f string")
    with pytest.raises(Exception):
        bad.select(clean_flag("f")).collect()
    labels = spark.createDataFrame([("low",), ("medium",), ("high",), ("High",), (None,)], "l string")
    assert [r[0] for r in labels.select(label_code("l")).collect()] == [0, 1, 2, None, None]


def test_event_classes(spark):
    vals = ["release delayed", "gameplay leak", "M&A talks", "Learning day", None,
            "Präsentation", "Confirmed sequel", "Patch"]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r[0] for r in df.select(classify_event_type("t")).collect()]
    assert got == ["Release", "Trailer/Reveal", "Corporate Event", "Earnings", "Other", "Other",
                   "Major Announcement", "Other"]


def test_strip_space_removes_carriage_returns(spark):
    df = spark.createDataFrame([(" a\r",), ("\tb ",), (None,)], "s string")
    assert [r[0] for r in df.select(strip_space("s")).collect()] == ["a", "b", None]


def test_exact_quantiles_interpolate(spark):
    rows = [("g", 1.0), ("g", 2.0), ("g", 4.0), ("g", 10.0), ("h", 5.0), ("h", None),
            (None, 3.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: (r.n, r.q1, r.q2, r.q3) for r in
           exact_quantiles(df, ["g"], "x", [0.25, 0.5, 0.75], ["q1", "q2", "q3"]).collect()}
    assert got == {"g": (4, 1.75, 3.0, 5.5), "h": (1, 5.0, 5.0, 5.0)}


def test_exact_quantiles_match_numpy_on_a_skewed_group(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    hot = rng.normal(size=3000)
    cold = rng.normal(size=7)
    rows = [("hot", float(v)) for v in hot] + [("cold", float(v)) for v in cold]
    df = spark.createDataFrame(rows, "g string, x double").repartition(13)
    got = {r.g: (r.q1, r.q2, r.q3) for r in
           exact_quantiles(df, ["g"], "x", [0.25, 0.5, 0.75], ["q1", "q2", "q3"]).collect()}
    for name, vals in [("hot", hot), ("cold", cold)]:
        want = np.quantile(vals, [0.25, 0.5, 0.75])
        assert np.allclose(got[name], want, rtol=0, atol=1e-12)


def test_describe_empty_and_filled(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "x double")
    r = describe(df, "x").first()
    assert (r["count"], r["q25"], r["q50"], r["q75"]) == (4, 1.75, 3.0, 5.5)
    empty = describe(df.where("x > 100"), "x").first()
    assert empty["count"] == 0 and empty["mean"] is None and empty["q50"] is None


def test_quote_file_lines_parse_and_reject(spark):
    from marketshock.sources.quote_files import parse_quote_lines

    # Made-up quote-file lines: preamble, padding, carriage returns, empty and
    # 'null' values, repeated dates, a bad date, texts that only casts take for numbers and a blank line.
    lines = ["Price,Adj Close", "Ticker,ABC", "Date,", "2024-01-02,10.5\r",
             "  2024-01-03 , 11 ", "2024-01-04,", "2024-01-05,null", "2024-01-03,12",
             "2024-13-01,9", "Jan 8 2024,9", "2024-01-08,abc", "   ", "2024-01-09,NaN",
             "2024-01-10,Infinity", "2024-01-10,12d", "2024-01-10,null", "2024-01-10,8", "2024-01-10,",
             "2024-01-02,99"]
    rows = [("ABC_daily.csv", i + 1, text) for i, text in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    prices, rejected = parse_quote_lines(df)
    got = {(r.ticker, r.date): r.adj_close for r in prices.collect()}
    assert got == {("ABC", D(2024, 1, 2)): 10.5, ("ABC", D(2024, 1, 3)): 12.0,
                   ("ABC", D(2024, 1, 4)): None, ("ABC", D(2024, 1, 5)): None,
                   ("ABC", D(2024, 1, 10)): 8.0}
    # Line 5 keeps a space before its comma, so its date part is not yyyy-MM-dd.
    assert sorted(r.line_no for r in rejected.collect()) == [5, 9, 10, 11, 13, 14, 15]


def test_wide_panel_of_more_than_ten_thousand_tickers(spark):
    rows = [(D(2024, 1, 1), f"t{i:05}", float(i)) for i in range(10_050)]
    df = spark.createDataFrame(rows, "date date, ticker string, adj_close double")
    (row,) = price_panel_wide(df).collect()
    assert len(row) == 10_051 and row[10_050] == 10_049.0


def test_caar_by_day_matches_brute_force(spark):
    from marketshock.plans.reports import caar_by_day

    # Weekdays of two weeks; Jan 6 and 7 are a weekend, Jan 9 has a null AR.
    ar = {D(2024, 1, d): 0.001 * d for d in (1, 2, 3, 4, 5, 8, 10)}
    ar[D(2024, 1, 9)] = None
    panel = spark.createDataFrame([("A", d, v) for d, v in ar.items()],
                                  "ticker string, date date, AR double")
    events = [("A", D(2024, 1, 3)), ("A", D(2024, 1, 8)), ("A", None), ("B", D(2024, 1, 3)),
              ("A", D(2024, 1, 8))]
    ev = spark.createDataFrame(events, "ticker string, trading_date date")
    got = {r.day_offset: (r.n_events, r.aar, r.caar) for r in caar_by_day(ev, panel, -2, 2).collect()}
    caar = 0.0
    for k in range(-2, 3):
        vals = [ar.get(t + dt.timedelta(days=k)) for tk, t in events if tk == "A" and t]
        vals = [v for v in vals if v is not None]
        aar = sum(vals) / len(vals) if vals else None
        caar += aar or 0.0
        n, g_aar, g_caar = got[k]
        assert n == len(vals)
        assert (g_aar is None and aar is None) or math.isclose(g_aar, aar)
        assert math.isclose(g_caar, caar, abs_tol=1e-15)
    assert len(got) == 5


def test_asof_join_matches_brute_force_on_random_rows(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    day = st.integers(0, 40).map(lambda k: D(2024, 1, 1) + dt.timedelta(days=k))
    keys = st.sampled_from(["A", "B", "C"])
    right_rows = st.lists(st.tuples(keys, day, st.one_of(st.none(), st.floats(-5, 5))),
                          max_size=25)
    left_rows = st.lists(st.tuples(st.one_of(st.none(), keys), st.one_of(st.none(), day)),
                         min_size=1, max_size=25)

    @settings(max_examples=12, deadline=None,
              suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(right_rows, left_rows)
    def check(right, left):
        # One right row per key and day, as in a de-duplicated price panel.
        panel = {}
        for k, d, v in right:
            panel[(k, d)] = v
        rows = [(k, d, v) for (k, d), v in panel.items()]
        r = spark.createDataFrame(rows, "k string, day date, v double")
        lf = spark.createDataFrame([(i, k, d) for i, (k, d) in enumerate(left)],
                                   "id int, k string, d date")
        got = {x.id: (x.matched, x.v) for x in
               asof_join_days(lf, r, "k", "d", "day", ["v"], "matched").collect()}
        assert len(got) == len(left)
        for i, (k, d) in enumerate(left):
            days = [dd for (kk, dd) in panel if kk == k and d is not None and dd <= d]
            want = (max(days), panel[(k, max(days))]) if days else (None, None)
            assert got[i] == want, (k, d)

    check()


def test_calendar_sums_match_brute_force_on_random_rows(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    from marketshock.operators.windows import add_calendar_sums

    day = st.integers(0, 30).map(lambda k: D(2024, 3, 1) + dt.timedelta(days=k))
    rows = st.lists(st.tuples(st.sampled_from(["A", "B"]), day,
                              st.one_of(st.none(), st.integers(-100, 100))),
                    min_size=1, max_size=30)
    bounds = st.tuples(st.integers(-6, 6), st.integers(-6, 6)).map(sorted)

    @settings(max_examples=10, deadline=None,
              suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(rows, bounds)
    def check(raw, lohi):
        lo, hi = lohi
        panel = {(k, d): (None if v is None else v / 1000) for k, d, v in raw}
        df = spark.createDataFrame([(k, d, v) for (k, d), v in panel.items()],
                                   "ticker string, date date, AR double")
        out = add_calendar_sums(df, "AR", "ticker", "date", {"car": (lo, hi)}).collect()
        assert len(out) == len(panel)
        for r in out:
            vals = [v for (k, d), v in panel.items()
                    if k == r.ticker and v is not None
                    and r.date + dt.timedelta(days=lo) <= d <= r.date + dt.timedelta(days=hi)]
            assert math.isclose(r.car, sum(vals), abs_tol=1e-12)

    check()


def test_one_value_that_holds_most_rows(spark):
    import numpy as np

    from marketshock.operators.stats import box_stats

    values = [0.5] * 5000 + [-3.0, 0.4, 0.6, 9.0]
    df = spark.createDataFrame([("hot", v) for v in values], "g string, x double").repartition(7)
    box = box_stats(df, ["g"], "x").first()
    assert (box.n, box.q1, box.median, box.q3, box.n_outliers) == (5004, 0.5, 0.5, 0.5, 4)
    assert (box.whisker_lo, box.whisker_hi) == (0.5, 0.5)
    found = exact_quantiles(df, ["g"], "x", [0.0001, 0.9995], ["low", "high"]).first()
    assert np.allclose([found.low, found.high], np.quantile(values, [0.0001, 0.9995]), rtol=0, atol=1e-12)


def test_asof_join_deals_out_rows_beyond_the_last_day(spark):
    from marketshock.operators import asof

    right = spark.createDataFrame([("A", "2020-01-02", 1.0), ("A", "2020-01-06", 2.0)], "k string, day string, v double")
    right = right.withColumn("day", F.to_date("day"))
    left = spark.range(600).select("id", F.lit("A").alias("k"), F.to_date(F.lit("2021-05-05")).alias("d"))
    joined = asof.asof_join_days(left, right, "k", "d", "day", ["v"], "matched")
    assert [tuple(r) for r in joined.groupBy("v").count().collect()] == [(2.0, 600)]
    calendar = asof.day_calendar(right, "k", "day", ["v"], "matched").groupBy("_lookup_day").count()
    assert sorted(r["count"] for r in calendar.collect()) == [1, 1, 1, 1, asof.SPREAD]


def test_asof_join_leaves_a_long_series_in_place(spark):
    from pyspark.sql.window import Window

    from marketshock.operators import asof

    series = spark.range(3000).select(F.col("id").cast("string").substr(-1, 1).alias("k"), F.col("id").alias("v"),
                                      F.date_add(F.lit(D(2000, 1, 1)), (F.col("id") / 10).cast("int") * 3).alias("day"))
    right = series.withColumn("total", F.sum("v").over(Window.partitionBy("k").orderBy("day")))
    rows = [(1, "0", D(2000, 1, 3)), (1, "0", D(2000, 1, 3)), (2, "0", D(2000, 1, 4)), (3, "7", D(2020, 1, 1)),
            (4, "7", None), (5, None, D(2000, 1, 4)), (6, "", D(2000, 1, 4)), (7, "7", D(1999, 1, 1))]
    left = spark.createDataFrame(rows, "id int, k string, d date")
    joined = asof.asof_join_days(left, right, "k", "d", "day", ["v", "total"], "matched", asof.key_spans(series, "k", "day"))
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan  # no row for every day of the calendar
    assert "Exchange" not in plan.split("Window [last(")[1].split("Union")[0]
    assert [tuple(r) for r in joined.orderBy("id").select("id", "matched", "v", "total").collect()] == [
        (1, D(2000, 1, 1), 0, 0), (1, D(2000, 1, 1), 0, 0), (2, D(2000, 1, 4), 10, 10),
        (3, D(2002, 6, 16), 2997, 450600), *[(i, None, None, None) for i in (4, 5, 6, 7)]]
    nothing = asof.asof_join_days(left, right.where("v < 0"), "k", "d", "day", ["v"], "matched")
    assert nothing.where("matched IS NULL AND v IS NULL").count() == len(rows)


def test_exact_quantiles_match_numpy_on_random_groups(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st
    import numpy as np

    # One group usually holds most of the values, so it spans several range partitions.
    rows = st.lists(st.tuples(st.sampled_from(["big"] * 6 + ["s1", "s2", None]),
                              st.one_of(st.none(), st.integers(-50, 50))),
                    min_size=1, max_size=60)

    @settings(max_examples=8, deadline=None,
              suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(rows)
    def check(raw):
        df = spark.createDataFrame([(g, None if v is None else float(v)) for g, v in raw],
                                   "g string, v double")
        probs = [0.0, 0.25, 0.5, 0.9, 1.0]
        names = ["q0", "q25", "q50", "q90", "q100"]
        got = {r.g: r for r in exact_quantiles(df, ["g"], "v", probs, names).collect()}
        groups = {}
        for g, v in raw:
            if g is not None and v is not None:
                groups.setdefault(g, []).append(float(v))
        assert set(got) == set(groups)
        for g, vals in groups.items():
            assert got[g].n == len(vals)
            want = np.quantile(np.array(vals), probs)  # linear interpolation at p*(n-1)
            for name, w in zip(names, want):
                assert math.isclose(got[g][name], w, abs_tol=1e-9), (g, name)

    check()


def test_returns_match_brute_force_on_random_prices(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    prices = st.lists(st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.5, 4.0, 10.0])),
                      min_size=1, max_size=20)

    @settings(max_examples=8, deadline=None,
              suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(prices)
    def check(ps):
        # Dates with gaps of one to three days; the previous row counts however old.
        rows, d = [], D(2024, 1, 1)
        for i, p in enumerate(ps):
            rows.append(("A", d, p))
            d += dt.timedelta(days=1 + i % 3)
        df = spark.createDataFrame(rows, "ticker string, date date, adj_close double")
        got = [r["return"] for r in simple_returns(df, "ticker", "date", "adj_close")
               .orderBy("date").collect()]
        carried, prev, want = None, None, []
        for p in ps:
            carried = p if p is not None else carried
            ok = carried is not None and prev is not None and prev != 0
            want.append(carried / prev - 1 if ok else None)
            prev = carried
        assert len(got) == len(want)
        for g, w in zip(got, want):
            assert (g is None and w is None) or math.isclose(g, w, abs_tol=1e-12)

    check()


def test_latest_per_key_ignores_arrival_order_on_random_rows(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 4),
                              st.integers(0, 3), st.one_of(st.none(), st.integers(0, 9))),
                    min_size=1, max_size=30)

    @settings(max_examples=8, deadline=None,
              suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(rows, st.randoms())
    def check(raw, rnd):
        shuffled = list(raw)
        rnd.shuffle(shuffled)
        schema = "k string, t int, b int, v int"
        df = spark.createDataFrame(shuffled, schema).repartition(3)
        got = {r.k: (r.t, r.b, r.v) for r in latest_per_key(df, ["k"], ["t", "b"]).collect()}
        # Brute force: the greatest (t, b), ties among whole rows to the greatest value,
        # nulls lowest, as Spark orders structs.
        want = {}
        for k, t, b, v in raw:
            rank = (t, b, -1 if v is None else v)
            if k not in want or rank > want[k][0]:
                want[k] = (rank, (t, b, v))
        assert got == {k: row for k, (_, row) in want.items()}

    check()


def test_market_model_matches_numpy_on_random_rows(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st
    import numpy as np

    pair = st.tuples(st.one_of(st.none(), st.sampled_from([-0.02, 0.0, 0.01, 0.03])),
                     st.one_of(st.none(), st.floats(-0.05, 0.05)))
    rows = st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), pair), min_size=1, max_size=30)

    @settings(max_examples=8, deadline=None,
              suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(rows)
    def check(raw):
        data = [(k, x, y) for k, (x, y) in raw]
        df = spark.createDataFrame(data, "ticker string, market_return double, return double")
        got = {r.ticker: (r.alpha, r.beta) for r in market_model(df).collect()}
        assert set(got) == {k for k, _, _ in data}
        for k in got:
            pts = [(x, y) for kk, x, y in data if kk == k and x is not None and y is not None]
            if not pts:
                assert got[k] == (None, None)
                continue
            x = np.array([[1.0, p[0]] for p in pts])
            y = np.array([p[1] for p in pts])
            # lstsq gives the minimum-norm answer when the market return is constant.
            (a, b), *_ = np.linalg.lstsq(x, y, rcond=None)
            assert math.isclose(got[k][0], a, abs_tol=1e-9), k
            assert math.isclose(got[k][1], b, abs_tol=1e-9), k

    check()


def test_dayfirst_dates_match_plain_python_on_random_text(spark):
    import re

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    def reference(text):
        if text is None:
            return None
        s = text.strip()
        m = re.fullmatch(r"(\d{1,2})\.(\d{1,2})\.(\d{2}|\d{4})", s)
        if m:
            d, mo, y = int(m[1]), int(m[2]), m[3]
            year = int(y) if len(y) == 4 else (2000 + int(y) if int(y) < 69 else 1900 + int(y))
        else:
            m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})", s)
            if not m:
                return None
            year, mo, d = int(m[1]), int(m[2]), int(m[3])
        try:
            return dt.date(year, mo, d)
        except ValueError:
            return None

    num = st.integers(0, 32)
    two = st.integers(0, 99).map(lambda y: f"{y:02d}")
    four = st.integers(1990, 2030).map(str)
    day_first = st.tuples(num, st.integers(0, 13), st.one_of(two, four), st.booleans()).map(
        lambda p: (f"{p[0]:02d}" if p[3] else str(p[0])) + f".{p[1]}." + p[2])
    iso = st.tuples(four, st.integers(0, 13), num).map(lambda p: f"{p[0]}-{p[1]:02d}-{p[2]:02d}")
    junk = st.sampled_from(["TBA", "Q3 2019", "", " ", "00.00.00", "1.1.1", "2019-7-4"])
    text = st.tuples(st.one_of(day_first, iso, junk), st.sampled_from(["", " ", "\t"])).map(
        lambda p: p[1] + p[0] + p[1])
    values = st.lists(st.one_of(st.none(), text), min_size=1, max_size=40)

    @settings(max_examples=6, deadline=None,
              suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(values)
    def check(vals):
        df = spark.createDataFrame([(v,) for v in vals], "s string")
        got = [r[0] for r in df.select(parse_dayfirst_date("s")).collect()]
        assert got == [reference(v) for v in vals]

    check()


def test_chart_statistics_match_numpy_on_random_values(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st
    import numpy as np

    from marketshock.operators.stats import box_stats, equal_width_histogram, gaussian_density

    values = st.lists(st.one_of(st.none(), st.integers(-40, 40).map(lambda v: v / 10)),
                      min_size=1, max_size=40)

    @settings(max_examples=5, deadline=None,
              suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(values)
    def check(raw):
        df = spark.createDataFrame([("g", v) for v in raw], "g string, x double")
        x = np.array([v for v in raw if v is not None])
        hist = {r.bin: r.n for r in equal_width_histogram(df, "x", 30).collect()}
        if len(x) == 0:
            assert hist == {}
        elif x.min() == x.max():
            assert hist == {1: len(x)}
        else:
            counts, _ = np.histogram(x, bins=30, range=(x.min(), x.max()))
            assert [hist[b] for b in range(1, 31)] == counts.tolist()
        dens = {r.point: (r.x, r.density) for r in gaussian_density(df, "x", 200).collect()}
        if len(x) < 2 or x.std(ddof=1) == 0:
            assert dens == {}
        else:
            h = x.std(ddof=1) * len(x) ** (-0.2)
            grid = np.linspace(x.min(), x.max(), 200)
            want = np.exp(-((grid[:, None] - x[None, :]) / h) ** 2 / 2).mean(axis=1)
            want /= h * math.sqrt(2 * math.pi)
            for k in (0, 57, 199):
                assert math.isclose(dens[k][0], grid[k], abs_tol=1e-9)
                assert math.isclose(dens[k][1], want[k], rel_tol=1e-9, abs_tol=1e-12)
        box = box_stats(df, ["g"], "x").collect()
        if len(x) == 0:
            assert box == []
        else:
            q1, med, q3 = np.quantile(x, [0.25, 0.5, 0.75])
            lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
            inside = x[(x >= lo) & (x <= hi)]
            r = box[0]
            assert (r.n, r.n_outliers) == (len(x), len(x) - len(inside))
            assert math.isclose(r.median, med, abs_tol=1e-12)
            assert (r.whisker_lo, r.whisker_hi) == (inside.min(), inside.max())

    check()


def test_event_classes_match_rule_list_on_random_text(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    from marketshock.functions.classify import EVENT_CLASS_RULES, OTHER_CLASS

    def reference(text):
        low = (text or "").lower()
        for words, label in EVENT_CLASS_RULES:
            if any(w in low for w in words):
                return label
        return OTHER_CLASS

    pieces = st.sampled_from(["Release", "DELAYED", "gameplay", "Leak", "M&A", "earnings",
                              "Learning", "hype", "lawsuit", "Zynga", "patch", "Ünïcode", " ",
                              "trailer", "confirmed"])
    text = st.lists(pieces, max_size=3).map(" ".join)
    values = st.lists(st.one_of(st.none(), text), min_size=1, max_size=30)

    @settings(max_examples=5, deadline=None,
              suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(values)
    def check(vals):
        df = spark.createDataFrame([(v,) for v in vals], "t string")
        got = [r[0] for r in df.select(classify_event_type("t")).collect()]
        assert got == [reference(v) for v in vals]

    check()
