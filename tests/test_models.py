"""Jobs whose output is not stated by SQL: checked against brute force or held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from marketshock import jobs
from marketshock.functions.classify import EVENT_CLASS_RULES, OTHER_CLASS


def test_approx_quantiles_within_rank_tolerance(spark, sf01):
    approx = {r.ticker: r for r in jobs.approx_ar_quantiles(spark, sf01).collect()}
    panel = jobs.abnormal_return_panel(spark, sf01).select("ticker", "AR").collect()
    values: dict[str, list[float]] = {}
    for t, ar in panel:
        if ar is not None and not math.isnan(ar):
            values.setdefault(t, []).append(ar)
    assert set(approx) == set(values)
    for t, vals in values.items():
        vals.sort()
        n = len(vals)
        assert approx[t].n == n
        for p, name in [(0.01, "p01"), (0.05, "p05"), (0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            got = getattr(approx[t], name)
            exact_rank = max(1, math.ceil(p * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, (t, name)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9, (t, name)


def classify_text(text) -> str:
    """Plain-Python version of the keyword rules, for the brute-force check."""
    if text is None or (isinstance(text, float) and math.isnan(text)):
        return OTHER_CLASS
    low = text.lower()
    for keywords, label in EVENT_CLASS_RULES:
        if any(k in low for k in keywords):
            return label
    return OTHER_CLASS


def test_car_regression_matches_numpy(spark, sf01):
    got = {r.term: (r.coefficient, r.n_obs) for r in jobs.car_regression(spark, sf01).collect()}
    labeled = jobs.labeled_events(spark, sf01).toPandas()
    closes = spark.read.parquet(f"{sf01}/index_closes.parquet").toPandas()
    df = labeled.merge(closes[["trade_date", "GVX"]], left_on="trading_date",
                       right_on="trade_date", how="inner")
    df = df[df["CAR_m1_p1"].notna() & df["GVX"].notna()]
    classes = np.array([classify_text(t) for t in df["event_type"]], dtype=object)
    present = sorted(set(classes) - {OTHER_CLASS})
    x = np.column_stack([np.ones(len(df)), df["GVX"].to_numpy()]
                        + [(classes == c).astype(float) for c in present])
    coef, *_ = np.linalg.lstsq(x, df["CAR_m1_p1"].to_numpy(), rcond=None)
    names = ["intercept", "gvx"] + [f"class_{c}" for c in present]
    assert sorted(got) == sorted(names)
    for name, b in zip(names, coef):
        assert got[name][1] == len(df)
        assert math.isclose(got[name][0], b, rel_tol=1e-6, abs_tol=1e-9), name


def test_car_regression_holdout_matches_numpy(spark, sf01):
    cutoff = "2019-01-01"
    got = {r.split: (r.n, r.r2, r.rmse) for r in
           jobs.car_regression_holdout(spark, sf01, cutoff).collect()}
    labeled = jobs.labeled_events(spark, sf01).toPandas()
    closes = spark.read.parquet(f"{sf01}/index_closes.parquet").toPandas()
    df = labeled.merge(closes[["trade_date", "GVX"]], left_on="trading_date",
                       right_on="trade_date", how="inner")
    df = df[df["CAR_m1_p1"].notna() & df["GVX"].notna()]
    classes = np.array([classify_text(t) for t in df["event_type"]], dtype=object)
    is_train = (df["trading_date"] < dt.date(2019, 1, 1)).to_numpy()
    present = sorted(set(classes[is_train]) - {OTHER_CLASS})
    x = np.column_stack([np.ones(len(df)), df["GVX"].to_numpy()]
                        + [(classes == c).astype(float) for c in present])
    y = df["CAR_m1_p1"].to_numpy()
    coef, *_ = np.linalg.lstsq(x[is_train], y[is_train], rcond=None)
    for split, mask in (("train", is_train), ("test", ~is_train)):
        err = y[mask] - x[mask] @ coef
        sst = ((y[mask] - y[mask].mean()) ** 2).sum()
        n, r2, rmse = got[split]
        assert n == mask.sum()
        assert math.isclose(r2, 1 - (err ** 2).sum() / sst, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(rmse, math.sqrt((err ** 2).mean()), rel_tol=1e-6)


def test_classifier_beats_majority_on_held_out_events(spark, sf01):
    pred = jobs.impact_classifier(spark, sf01).toPandas()
    test = pred[pred["split"] == "test"]
    assert len(test) > 50
    accuracy = (test["predicted_label"] == test["impact_label"]).mean()
    majority = test["impact_label"].value_counts(normalize=True).max()
    assert accuracy > majority
    assert pred["probability"].between(0, 1).all()


def test_strict_impact_check_fails(spark, odd):
    assert jobs.check_impact_domain(spark, odd).count() > 0
    with pytest.raises(ValueError):
        jobs.check_impact_domain(spark, odd, strict=True)
