"""Summaries of labeled events and of the price panel.

Every report is an aggregate over the study tables. Grouped reports use hash
aggregates with map-side combining, so a ticker or event type holding most
events costs one partial row per task before the shuffle. Box plots use the
exact distributed quantiles of ``operators.stats``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketshock.functions.classify import OTHER_CLASS, classify_event_type
from marketshock.functions.text import contains_flag, normalize_text
from marketshock.operators import fixed_effects
from marketshock.operators.bootstrap import mean_interval
from marketshock.operators.regression import normal_equations, solve_least_squares
from marketshock.operators.stats import (
    box_stats,
    equal_width_histogram,
    gaussian_density,
)
from marketshock.session import materialize
from marketshock.sources.quotes import MARKET_TICKER

HISTOGRAM_BINS = 30
DENSITY_POINTS = 200


def _label_counts() -> list:
    return [F.count_if(F.col("impact_label") == lab).alias(f"n_{lab.lower()}")
            for lab in ("High", "Medium", "Low")]


def label_counts(labeled: DataFrame) -> DataFrame:
    """Events per impact label (labels without events have no row)."""
    return labeled.groupBy("impact_label").agg(F.count(F.lit(1)).alias("n_events"))


def mean_car_by_type(labeled: DataFrame) -> DataFrame:
    """Mean ``CAR_m1_p1`` and event count per raw event type (null type left out)."""
    return (labeled.where(F.col("event_type").isNotNull())
            .groupBy("event_type")
            .agg(F.avg("CAR_m1_p1").alias("mean_car"), F.count(F.lit(1)).alias("n_events")))


def car_by_sentiment(labeled: DataFrame) -> DataFrame:
    """Event count and mean CARs per cleaned (trimmed, lower-cased) sentiment."""
    return (labeled.withColumn("sentiment", normalize_text("sentiment", lower=True))
            .groupBy("sentiment")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.avg("CAR_m1_p1").alias("mean_car_m1_p1"),
                 F.avg("CAR_0_5").alias("mean_car_0_5")))


def manual_vs_computed_impact(labeled: DataFrame) -> DataFrame:
    """Cross-tabulation of the analysts' expected impact against the computed label."""
    return (labeled.withColumn("manual", normalize_text("impact_expectation_manual", lower=True))
            .groupBy("manual", "impact_label").agg(F.count(F.lit(1)).alias("n_events")))


def ticker_event_summary(labeled: DataFrame, models: DataFrame) -> DataFrame:
    """Per ticker: events, aligned events, mean CAR, label mix and model coefficients."""
    per = (labeled.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count("trading_date").alias("n_matched"),
        F.avg("CAR_m1_p1").alias("mean_car_m1_p1"),
        *_label_counts()))
    return per.join(models, "ticker", "left").select(
        "ticker", "n_events", "n_matched", "mean_car_m1_p1", "n_high", "n_medium", "n_low",
        "alpha", "beta")


def event_alignment_gaps(aligned: DataFrame) -> DataFrame:
    """Events whose trading day lies before the event date, with the gap in days."""
    gap = F.datediff(F.col("event_date"), F.col("trading_date"))
    return (aligned.where(F.col("trading_date").isNotNull()
                          & (F.col("trading_date") < F.col("event_date")))
            .select("event_id", "ticker", "event_date", "trading_date",
                    gap.cast("int").alias("gap_days")))


def largest_car_events(labeled: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` events of largest and the ``k`` of smallest ``CAR_m1_p1``.

    Ties break by ``event_id``. Each side is a top-k (Spark keeps k rows per
    task and merges them), so no full sort of the events takes place.
    """
    base = (labeled.where(F.col("CAR_m1_p1").isNotNull())
            .select("event_id", "ticker", "CAR_m1_p1"))
    top = base.orderBy(F.col("CAR_m1_p1").desc(), "event_id").limit(k)
    bottom = base.orderBy(F.col("CAR_m1_p1").asc(), "event_id").limit(k)
    w_top = Window.orderBy(F.col("CAR_m1_p1").desc(), "event_id")
    w_bot = Window.orderBy(F.col("CAR_m1_p1").asc(), "event_id")
    return (top.select(F.lit("top").alias("side"), F.row_number().over(w_top).alias("rank"),
                       "event_id", "ticker", "CAR_m1_p1")
            .unionByName(bottom.select(F.lit("bottom").alias("side"),
                                       F.row_number().over(w_bot).alias("rank"),
                                       "event_id", "ticker", "CAR_m1_p1")))


def search_events(labeled: DataFrame, pattern: str) -> DataFrame:
    """Labeled events whose ``event_id`` contains a match of ``pattern``, case ignored."""
    return (labeled.where(F.col("event_id").rlike("(?iu)" + pattern))
            .select("event_id", "ticker", "event_date", "trading_date", "CAR_m1_p1",
                    "impact_label"))


def classify_events(current_records: DataFrame) -> DataFrame:
    """Event class of each current event record by the ordered keyword rules."""
    return current_records.select("event_id", "event_type",
                                  classify_event_type("event_type").alias("event_class"))


def mean_car_by_event_class(labeled: DataFrame) -> DataFrame:
    """Count, alignment, mean abnormal returns and label mix per event class.

    The class follows from the labeled event's own ``event_type`` (copied
    unchanged from the current record), so no join to the class table is needed.
    """
    return (labeled.withColumn("event_class", classify_event_type("event_type"))
            .groupBy("event_class").agg(
                F.count(F.lit(1)).alias("n_events"),
                F.count("trading_date").alias("n_matched"),
                F.avg("AR_event").alias("mean_ar_event"),
                F.avg("CAR_m1_p1").alias("mean_car_m1_p1"),
                F.avg("CAR_0_5").alias("mean_car_0_5"),
                *_label_counts()))


def car_box_by(labeled: DataFrame, column: str) -> DataFrame:
    """Box-plot statistics of ``CAR_m1_p1`` per value of ``column`` (null left out)."""
    return box_stats(labeled, [column], "CAR_m1_p1")


def car_box_by_flag(labeled: DataFrame) -> DataFrame:
    """Box-plot statistics of flagship-studio events against the rest."""
    flagged = labeled.withColumn("is_flagship", contains_flag("is_flagship_studio"))
    return box_stats(flagged, ["is_flagship"], "CAR_m1_p1")


def car_histogram(labeled: DataFrame, column: str = "CAR_m1_p1",
                  bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram of a CAR or AR column of labeled events."""
    return equal_width_histogram(labeled, column, bins)


def car_density(labeled: DataFrame, column: str = "CAR_m1_p1",
                points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density curve of a CAR column on an even grid."""
    return gaussian_density(labeled, column, points)


def approx_ar_quantiles(ar_panel: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 1st, 5th, 50th, 95th and 99th percentiles of daily AR per ticker.

    ``percentile_approx`` keeps a bounded sketch per ticker and merges sketches
    across tasks; with ``accuracy`` a the rank error is at most n / a.
    """
    probs = [0.01, 0.05, 0.5, 0.95, 0.99]
    q = F.percentile_approx("AR", probs, accuracy)
    per = (ar_panel.where(F.col("AR").isNotNull() & ~F.isnan("AR"))
           .groupBy("ticker").agg(F.count("AR").alias("n"), q.alias("_q")))
    names = ["p01", "p05", "p50", "p95", "p99"]
    return per.select("ticker", "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def event_volatility(labeled: DataFrame, index_closes: DataFrame) -> DataFrame:
    """Volatility index level (``GVX``) on each aligned event's trading day.

    The index table has one row per date, bounded by the calendar, so it is
    broadcast to the events.
    """
    gvx = F.broadcast(index_closes.select(F.col("trade_date").alias("trading_date"),
                                          F.col("GVX").alias("gvx")))
    return (labeled.where(F.col("trading_date").isNotNull())
            .join(gvx, "trading_date", "left")
            .select("event_id", "trading_date", "gvx", "CAR_m1_p1"))


def _regression_sample(labeled: DataFrame, index_closes: DataFrame) -> DataFrame:
    """Events with a CAR and a trading day whose ``GVX`` is known, with their class.

    The index table has one row per date, bounded by the calendar, so it is
    broadcast to the events.
    """
    gvx = F.broadcast(index_closes.select(F.col("trade_date").alias("trading_date"),
                                          F.col("GVX").alias("gvx")))
    return (labeled.where(F.col("trading_date").isNotNull())
            .select("trading_date", "event_type", "CAR_m1_p1")
            .join(gvx, "trading_date", "inner")
            .where(F.col("CAR_m1_p1").isNotNull() & F.col("gvx").isNotNull()
                   & ~F.isnan("CAR_m1_p1") & ~F.isnan("gvx"))
            .withColumn("event_class", classify_event_type("event_type")))


def _regression_terms(sample: DataFrame) -> list:
    """``intercept``, ``gvx`` and one indicator per class in the sample but "Other"."""
    classes = sorted(r[0] for r in sample.select("event_class").distinct().collect()
                     if r[0] != OTHER_CLASS)
    terms = [("intercept", F.lit(1.0)), ("gvx", F.col("gvx"))]
    terms += [(f"class_{c}", (F.col("event_class") == c).cast("double")) for c in classes]
    return terms


def car_regression(labeled: DataFrame, index_closes: DataFrame) -> DataFrame:
    """Cross-sectional OLS of ``CAR_m1_p1`` on volatility and event-class indicators.

    Sample: events with a CAR and a trading day whose ``GVX`` is known. Terms:
    ``intercept``, ``gvx`` and ``class_<name>`` for every class present except
    "Other" (the base class). The data is reduced to the normal equations in
    one aggregate; the small system is solved on the driver.
    """
    spark = labeled.sparkSession
    sample = _regression_sample(labeled, index_closes)
    terms = _regression_terms(sample)
    n, xtx, xty = normal_equations(sample, "CAR_m1_p1", terms)
    schema = "term string, coefficient double, n_obs bigint"
    if n == 0:
        return spark.createDataFrame([], schema)
    coef = solve_least_squares(xtx, xty)
    rows = [(name, float(b), n) for (name, _), b in zip(terms, coef)]
    return spark.createDataFrame(rows, schema)


def car_fixed_effects(labeled: DataFrame, index_closes: DataFrame, game_sales: DataFrame) -> DataFrame:
    """OLS of ``CAR_m1_p1`` on game sales, volatility and event class, with effects for franchises and tickers.

    ``game_sales`` has ``event_id`` and ``total_global_sales``. The sample is the events with all of these. One row
    per term; ``coefficient`` is null where the sample does not settle it, ``std_error`` also without
    degrees of freedom left.
    """
    spark = labeled.sparkSession
    events = labeled.select("event_id", "ticker", F.trim("franchise").alias("franchise"),
                            classify_event_type("event_type").alias("event_class"))
    sample = (events.join(event_volatility(labeled, index_closes), "event_id")
              .join(game_sales.select("event_id", F.col("total_global_sales").alias("sales")), "event_id")
              .select("franchise", "ticker", "event_class", "sales", "gvx", "CAR_m1_p1").dropna())
    sample = materialize(sample)
    classes = sorted(r[0] for r in sample.select("event_class").distinct().collect() if r[0] != OTHER_CLASS)
    flags = {f"class_{c}": (F.col("event_class") == c).cast("double") for c in classes}
    terms = ["sales", "gvx", *flags]
    fit = fixed_effects.fit(sample.withColumns(flags), "CAR_m1_p1", terms, "franchise", "ticker")
    rows = [] if fit is None else [
        (term, *[None if np.isnan(v) else float(v) for v in (b, error)], fit.n, None if np.isnan(fit.r2) else fit.r2)
        for term, b, error in zip(terms, fit.coefficients, fit.errors)]
    return spark.createDataFrame(rows, "term string, coefficient double, std_error double, n_obs bigint, r2 double")


def price_coverage(panel: DataFrame) -> DataFrame:
    """Per ticker: rows, first and last date, rows with a null price."""
    return panel.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.col("adj_close").isNull()).alias("n_null_prices"))


def missing_quote_days(panel: DataFrame, market: str = MARKET_TICKER) -> DataFrame:
    """Per ticker, market trading days inside its quoted span without a price row.

    Market days are the dates on which the index has a row. The number of
    market days in a span comes from a running count of market days looked up
    at both ends of the span, and the days a ticker covers from a semi join
    with the market days; both lookup tables hold one row per calendar day, so
    they are broadcast and no ticker's rows are sorted or paired.
    """
    market_days = panel.where(F.col("ticker") == market).select("date").distinct()
    w = Window.orderBy("date")
    # One row per market day, bounded by the calendar: a global window is cheap.
    numbered = market_days.withColumn("_k", F.row_number().over(w)).withColumn(
        "_next", F.lead("date").over(w))
    running = numbered.select(
        F.explode(F.sequence("date", F.coalesce(F.date_sub("_next", 1), F.col("date"))))
        .alias("_day"), F.col("_k").cast("long").alias("_k"))
    last_market_day = market_days.agg(F.max("date")).scalar()
    spans = (panel.where(F.col("ticker") != market).groupBy("ticker")
             .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date")))
    upto_last = F.broadcast(running.select(F.col("_day").alias("_d1"), F.col("_k").alias("_k1")))
    before_first = F.broadcast(running.select(F.col("_day").alias("_d0"),
                                              F.col("_k").alias("_k0")))
    counted = (spans
               .withColumn("_d1", F.least(F.col("last_date"), last_market_day))
               .withColumn("_d0", F.least(F.date_sub("first_date", 1), last_market_day))
               .join(upto_last, "_d1", "left").join(before_first, "_d0", "left")
               .withColumn("n_market_days",
                           F.greatest(F.coalesce("_k1", F.lit(0)) - F.coalesce("_k0", F.lit(0)),
                                      F.lit(0)).cast("long")))
    present = (panel.where(F.col("ticker") != market)
               .join(F.broadcast(market_days), "date", "left_semi")
               .groupBy("ticker").agg(F.count(F.lit(1)).alias("_present")))
    return (counted.join(present, "ticker", "left")
            .select("ticker", "first_date", "last_date", "n_market_days",
                    (F.col("n_market_days") - F.coalesce("_present", F.lit(0)))
                    .cast("long").alias("n_missing")))


def car_significance(labeled: DataFrame, column: str = "CAR_m1_p1") -> DataFrame:
    """Cross-sectional t-test of the mean CAR per event class.

    Per class: events with a CAR, mean, sample standard deviation, the
    t-statistic ``mean / (std / sqrt(n))`` of the null hypothesis "no
    abnormal return", null below two events or with zero deviation.
    """
    v = F.col(column)
    per = (labeled.where(v.isNotNull() & ~F.isnan(column))
           .withColumn("event_class", classify_event_type("event_type"))
           .groupBy("event_class")
           .agg(F.count(v).alias("n"), F.avg(v).alias("mean_car"),
                F.stddev_samp(v).alias("std_car")))
    t = F.when((F.col("n") >= 2) & (F.col("std_car") > 0),
               F.col("mean_car") / (F.col("std_car") / F.sqrt(F.col("n"))))
    return per.select("event_class", "n", "mean_car", "std_car", t.alias("t_stat"))


def caar_by_day(events: DataFrame, ar_panel: DataFrame, lo: int = -5, hi: int = 5) -> DataFrame:
    """Average and cumulative average abnormal return per calendar day around events.

    ``events`` are aligned events (``ticker``, ``trading_date``). For every
    event with a trading day and every offset ``d`` in ``lo .. hi``
    calendar days, the AR of the event's ticker on ``trading_date + d`` is
    looked up (weekends and missing quotes give none). Per offset:
    ``n_events`` counts the non-null ARs found, ``aar`` is their mean (null
    when none), and ``caar`` sums ``aar`` from ``lo`` up to the offset, a
    null ``aar`` adding nothing. This is the event study's average path of
    abnormal returns around the event.

    Events of one ticker and trading day are counted first, so a busy day is one
    row, repeated once per offset and joined to the panel on ``(ticker, date)``.
    The result has one row per offset, so the running sum is a window over a
    handful of rows.
    """
    if lo > hi:
        raise ValueError(f"window start {lo} is after its end {hi}")
    offsets = (events.where(F.col("trading_date").isNotNull())
               .groupBy("ticker", "trading_date").agg(F.count("*").alias("n"))
               .select("ticker", "trading_date", "n",
                       F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("day_offset"))
               .withColumn("date", F.date_add("trading_date", F.col("day_offset"))))
    ar = ar_panel.select("ticker", "date", "AR")
    found = F.sum(F.when(F.col("AR").isNotNull(), F.col("n")).otherwise(0))
    per_day = (offsets.join(ar, ["ticker", "date"], "left")
               .groupBy("day_offset")
               .agg(found.alias("n_events"),
                    F.when(found > 0, F.sum(F.col("AR") * F.col("n")) / found).alias("aar")))
    running = Window.orderBy("day_offset").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(F.col("day_offset").cast("int"), "n_events", "aar",
                          F.sum(F.coalesce(F.col("aar"), F.lit(0.0))).over(running)
                          .alias("caar"))


def car_regression_holdout(labeled: DataFrame, index_closes: DataFrame,
                           cutoff: str = "2022-01-01") -> DataFrame:
    """Out-of-sample check of the CAR regression: fit before ``cutoff``, score from it on.

    The regression of ``car_regression`` is fitted on events whose trading day
    lies before ``cutoff`` (its terms are the classes present there) and
    applied to both sides of the split. One row per split, ``train`` and
    ``test``: ``n`` events, ``r2`` (1 - SSE/SST around the split's own mean,
    null with fewer than two events or no variation) and ``rmse``. No rows
    when the training side is empty. Splitting by date, not at random, asks
    whether what explained past events explains later ones.
    """
    spark = labeled.sparkSession
    schema = "split string, n bigint, r2 double, rmse double"
    sample = _regression_sample(labeled, index_closes).withColumn(
        "split", F.when(F.col("trading_date") < F.lit(cutoff).cast("date"), "train")
        .otherwise("test"))
    train = sample.where(F.col("split") == "train")
    terms = _regression_terms(train)
    n, xtx, xty = normal_equations(train, "CAR_m1_p1", terms)
    if n == 0:
        return spark.createDataFrame([], schema)
    coef = solve_least_squares(xtx, xty)
    pred = sum((c * float(b) for (_, c), b in zip(terms, coef)), F.lit(0.0))
    y = F.col("CAR_m1_p1")
    stats = (sample.withColumn("_err", y - pred).groupBy("split")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.sum(F.col("_err") * F.col("_err")).alias("_sse"),
                  F.var_pop(y).alias("_var")))
    sst = F.col("_var") * F.col("n")
    r2 = F.when((F.col("n") >= 2) & (sst > 0), F.lit(1.0) - F.col("_sse") / sst)
    return stats.select("split", "n", r2.alias("r2"),
                        F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"))


def mean_car_interval(labeled: DataFrame, column: str = "CAR_m1_p1") -> DataFrame:
    """Mean CAR per event class with a bootstrap interval that holds 95 % of resampled means."""
    events = labeled.select("event_id", column, classify_event_type("event_type").alias("event_class"))
    return mean_interval(events, "event_class", "event_id", column).withColumnRenamed("mean", "mean_car")
