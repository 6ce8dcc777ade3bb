"""Fixed effects, intervals, volatility and breaks against direct calculations in numpy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from frames import assert_same_rows, spark_rows
from marketshock import jobs
from marketshock.operators import fixed_effects
from marketshock.operators.bootstrap import mean_interval
from marketshock.plans import benchmarks, publishers, reports


def dense_fit(rows, levels):
    """Least squares with one indicator for each level, and which coefficients it settles."""
    x = np.array([r[2:-1] for r in rows], dtype=float)
    flags = np.array([[r[0] == a for a in levels[0]] + [r[1] == b for b in levels[1]] for r in rows], dtype=float)
    full, y = np.column_stack([x, np.ones(len(x)), flags]), np.array([r[-1] for r in rows])
    slopes, _, rank, _ = np.linalg.lstsq(full, y, rcond=None)
    inverse = np.linalg.pinv(full.T @ full, rcond=1e-12)
    settled = np.abs(np.diag(inverse @ (full.T @ full)) - 1)[:x.shape[1]] < 1e-8
    left = ((y - full @ slopes) ** 2).sum()
    errors = np.sqrt(left / (len(y) - rank) * np.diag(inverse))[:x.shape[1]]
    return np.where(settled, slopes[:x.shape[1]], np.nan), np.where(settled, errors, np.nan), 1 - left / ((y - y.mean()) ** 2).sum()


@pytest.mark.parametrize("links,held", [("many", 500), ("separate", 500), ("many", 0), ("separate", 0)])
def test_fixed_effects_equal_dense_least_squares(spark, monkeypatch, links, held):
    monkeypatch.setattr(fixed_effects, "PAIRS_HELD", held)  # 0: no pair is held in memory
    random = np.random.default_rng(3)
    rows = []
    for i in range(400):
        a = int(random.integers(12))
        b = int(random.integers(7)) if links == "many" else a % 3
        x, z, noise = (float(v) for v in random.normal(size=3))
        # The third regressor is the level's own: effects take it out. The fourth repeats the first two.
        rows.append((f"a{a}", f"b{b}", x, z, float(a % 5), x + z if links == "many" else z * z,
                     2 * x - z + 0.3 * a - 0.7 * b + noise / 4))
    table = spark.createDataFrame(rows, "a string, b string, x double, z double, own double, sum double, y double")
    fit = fixed_effects.fit(table, "y", ["x", "z", "own", "sum"], "a", "b")
    slopes, errors, r2 = dense_fit(rows, [sorted({r[i] for r in rows}) for i in (0, 1)])
    assert np.isnan(slopes[2]) and np.isnan(slopes[0]) == (links == "many")
    np.testing.assert_allclose(fit.coefficients, slopes, rtol=1e-7)
    np.testing.assert_allclose(fit.errors, errors, rtol=1e-7)
    assert fit.r2 == pytest.approx(r2) and fit.n == 400


def test_fixed_effects_of_no_events(spark):
    table = spark.createDataFrame([], "a string, b string, x double, y double")
    assert fixed_effects.fit(table, "y", ["x"], "a", "b") is None


def test_fixed_effects_job_has_a_row_per_term(spark, sf01):
    rows = jobs.car_fixed_effects(spark, sf01).collect()
    terms = [r.term for r in rows]
    assert terms[:2] == ["sales", "gvx"] and len(set(terms)) == len(terms) and "class_Other" not in terms
    assert len({(r.n_obs, r.r2) for r in rows}) == 1 and 0 <= rows[0].r2 <= 1


def test_bootstrap_interval_covers_and_repeats(spark):
    random = np.random.default_rng(5)
    skewed = random.exponential(size=40)
    rows = ([("skewed", f"s{i}", float(v)) for i, v in enumerate(skewed)] + [("equal", f"e{i}", 0.1) for i in range(9)]
            + [("one", "o", -2.0), ("none", "n", None)])
    table = spark.createDataFrame(rows, "g string, id string, v double")
    found = {r.g: r for r in mean_interval(table.repartition(7), "g", "id", "v").collect()}
    again = {r.g: r for r in mean_interval(table.coalesce(1).orderBy("v"), "g", "id", "v").collect()}
    assert {g: (r.lo, r.hi) for g, r in found.items()} == {g: (r.lo, r.hi) for g, r in again.items()}
    assert set(found) == {"skewed", "equal", "one"}
    assert (found["equal"].lo, found["equal"].hi, found["one"].lo) == (0.1, 0.1, -2.0)
    means = np.sort(random.choice(skewed, size=(200_000, 40)).mean(axis=1))
    lo, hi = (np.searchsorted(means, found["skewed"][c]) / len(means) for c in ("lo", "hi"))
    assert 0.01 < lo < 0.04 and 0.96 < hi < 0.99


def test_volatility_equals_a_plain_loop(spark):
    random = np.random.default_rng(7)
    values = [None if i % 13 == 5 else float(v) for i, v in enumerate(random.normal(size=1500) / 50)]
    day = dt.date(2000, 1, 1)
    rows = [("T", day + dt.timedelta(days=3 * i), v) for i, v in enumerate(values)]
    # Worked out by hand: 0.01, null, 0.02, 0.01.
    rows += [("U", day + dt.timedelta(days=i), v) for i, v in enumerate([0.01, None, 0.02, 0.01])]
    panel = spark.createDataFrame(rows, "ticker string, date date, AR double").repartition(5)
    found = {(r.ticker, r.date): r for r in benchmarks.scaled_abnormal_returns(panel).collect()}
    square, before = None, None
    for ticker, date, value in rows[:1500]:
        row = found[ticker, date]
        if value is None:
            assert row.volatility is None and row.scaled_ar is None
            continue
        square = before if square is None else 0.94 * square + 0.06 * before
        assert row.volatility == (None if square is None else pytest.approx(square ** 0.5, rel=1e-12))
        before = value * value
    by_hand = [found["U", day + dt.timedelta(days=i)] for i in range(4)]
    assert [r.scaled_ar and round(r.scaled_ar, 6) for r in by_hand] == [None, None, 2, 0.920575]


def slow_break(x, y, least):
    def line(x, y):
        full = np.column_stack([np.ones(len(x)), x])
        b = np.linalg.lstsq(full, y, rcond=None)[0]
        return ((y - full @ b) ** 2).sum(), b[1]

    cuts = [(line(x[:i], y[:i])[0] + line(x[i:], y[i:])[0], i) for i in range(least, len(x) - least + 1)]
    s1, at = min(cuts)
    return at, line(x[:at], y[:at])[1], line(x[at:], y[at:])[1], (line(x, y)[0] - s1) / 2 / (s1 / (len(x) - 4))


def test_breaks_in_beta_are_found(spark):
    random = np.random.default_rng(11)
    x = random.normal(size=300) / 50
    day = dt.date(2000, 1, 1)
    series = {"BREAK": np.where(np.arange(300) < 120, 0.4, 1.6) * x + random.normal(size=300) / 500,
              "STEADY": 0.8 * x + random.normal(size=300) / 500, "EXACT": 0 * x}
    rows = [(t, day + dt.timedelta(days=i), float(v), float(m)) for t, y in series.items() for i, (v, m) in enumerate(zip(y, x))]
    rows += [("SHORT", *r[1:]) for r in rows[:99]] + [("^GIX", *r[1:]) for r in rows[:300]] + [("BREAK", day, None, 0.1)]
    returns = spark.createDataFrame(rows, "ticker string, date date, return double, market_return double")
    found = {r.ticker: r for r in benchmarks.beta_breaks(returns, 50).collect()}
    assert set(found) == set(series)
    for ticker in ("BREAK", "STEADY"):
        at, before, after, f = slow_break(x, series[ticker], 50)
        row = found[ticker]
        assert row.break_date == day + dt.timedelta(days=at)
        np.testing.assert_allclose([row.beta_before, row.beta_after, row.f_stat], [before, after, f], rtol=1e-8)
    assert found["BREAK"].break_date == day + dt.timedelta(days=120) and found["BREAK"].f_stat > 100 > 20 > found["STEADY"].f_stat
    assert found["EXACT"].f_stat is None and found["EXACT"].break_date == day + dt.timedelta(days=50)


def test_peers_equal_all_pairs_whatever_the_blocks(spark, monkeypatch):
    monkeypatch.setattr(benchmarks, "TICKERS_IN_BLOCK", 5)
    monkeypatch.setattr(benchmarks, "TICKERS_AT_ONCE", 2)
    random, day = np.random.default_rng(4), dt.date(2020, 1, 1)
    market = random.normal(size=60)
    series = {name: market * random.uniform(0, 2) + random.normal(size=60) for name in [*"ABCDEFGHIJKLMNOPQ", "^GIX"]}
    known = {name: random.random(60) < 0.8 for name in series}
    rows = [(name, day + dt.timedelta(days=i), float(v)) for name, values in series.items()
            for i, v in enumerate(values) if known[name][i]]
    found = benchmarks.peers(spark.createDataFrame(rows, "ticker string, date date, return double"), 3, 38).collect()
    expected = {}
    for name, values in series.items():
        both = {other: known[name] & known[other] for other in series if other not in (name, "^GIX")}
        scores = sorted((-np.corrcoef(values[b], series[other][b])[0, 1], other) for other, b in both.items() if b.sum() >= 38)
        expected |= {(name, i + 1): (other, -score) for i, (score, other) in enumerate(scores[:3])}
    assert {(r.ticker, r["rank"]): r.peer for r in found} == {key: peer for key, (peer, _) in expected.items()}
    assert len(found) == len(expected)
    for r in found:
        assert r.correlation == pytest.approx(expected[r.ticker, r["rank"]][1], abs=1e-12)


@pytest.mark.parametrize("at_once", [2, 1000])
def test_names_match_like_all_pairs(spark, monkeypatch, at_once):
    monkeypatch.setattr(publishers, "NAMES_AT_ONCE", at_once)
    monkeypatch.setattr(publishers, "KNOWN_AT_ONCE", at_once)
    # Made-up publisher names.
    known = [("A", "Northwind Games"), ("B", "Northwind Game"), ("C", "Blue Harbor"), ("D", "X"), ("E", "blue harbor ")]
    names = ["NORTHWIND GAMES", "Northwind Games Inc.", " blue  harbor", "Harbor Blue", "x", "", "Zzz", "North"]
    found = publishers.match_names(spark.createDataFrame([(n,) for n in names], "name string"),
                                   spark.createDataFrame(known, "key string, match string")).collect()

    def pieces(name):
        name = f"  {name.strip().lower()} "
        return {name[i:i + 3] for i in range(len(name) - 2)}

    expected = []
    for name in names:
        a = pieces(name)
        score, key, match = min((-len(a & pieces(m)) / len(a | pieces(m)), k, m) for k, m in known)
        expected.append((name, key, match, -score) if -score >= 0.45 else (name, None, None, None))
    assert_same_rows([tuple(r) for r in found], expected)


def test_search_ignores_the_case_of_all_letters(spark):
    labeled = spark.sql("SELECT 'É_2019' AS event_id, 'T' AS ticker, current_date() AS event_date, "
                        "current_date() AS trading_date, 0.1D AS CAR_m1_p1, 'High' AS impact_label")
    assert reports.search_events(labeled, "é_").count() == 1


def test_features_keep_text_as_typed(spark, odd):
    typed = jobs.ml_dataset(spark, odd, clean_text=False).columns
    assert len(typed) > len(jobs.ml_dataset(spark, odd).columns)


@pytest.mark.parametrize("name", ["beta_breaks", "scaled_abnormal_returns", "mean_car_interval"])
def test_jobs_run_on_odd_tables(spark, name, odd):
    columns, rows = spark_rows(getattr(jobs, name)(spark, odd))
    assert rows and len({r[:2] for r in rows}) == len(rows)


def test_a_block_of_tickers_is_sent_to_itself_once(spark):
    rows = [(name, dt.date(2020, 1, 1 + i), float(v)) for name, values in (("A", (1, 2, 4)), ("B", (2, 4, 9)))
            for i, v in enumerate(values)]
    found = benchmarks.peers(spark.createDataFrame(rows, "ticker string, date date, return double"), 1, 3)
    assert [(r.ticker, r.peer) for r in found.orderBy("ticker").collect()] == [("A", "B"), ("B", "A")]
    plan = found._jdf.queryExecution().optimizedPlan().toString().replace("#", " ")
    assert "< other" in plan or "> one" in plan
