"""The event study: market model, abnormal returns and event windows.

For every ticker the market model ``return = alpha + beta * market_return``
is fitted by least squares over its whole history. The abnormal return (AR)
of a day is the part of the return the model does not explain; the
cumulative abnormal return (CAR) of an event sums AR over calendar days
around the event's trading day.

Windows are computed once per panel row (a range window per ticker, bounded by
the length of the calendar), and events pick up the values of their trading
day through one as-of join. No per-event scan of the panel takes place, and
events of a hot ticker spread over many join keys instead of one window
partition.

The return panel feeds several consumers (the model fit, the AR rows, the
key spans); at scale, write it or checkpoint it once (``jobs`` does) so that
the quote de-duplication and the return window run a single time.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketshock.functions.classify import impact_label
from marketshock.operators.asof import asof_join_days, key_spans
from marketshock.operators.regression import market_model
from marketshock.operators.windows import add_calendar_sums
from marketshock.plans.prices import RETURN_COLUMNS
from marketshock.schemas import ALIGNED_COLUMNS, CAR_COLUMNS, LABELED_COLUMNS

AR_COLUMNS = RETURN_COLUMNS + ["expected_return", "AR"]

#: CAR windows around the trading day, in calendar days, bounds included.
AROUND_WINDOWS = {"CAR_m1_p1": (-1, 1), "CAR_m5_p5": (-5, 5)}
#: CAR windows starting on the trading day.
POST_WINDOWS = {"CAR_0_1": (0, 1), "CAR_0_3": (0, 3), "CAR_0_5": (0, 5)}

ALIGN_PAYLOAD = ["adj_close", "return", "market_return"]


def fit_market_model(returns: DataFrame) -> DataFrame:
    """``ticker, alpha, beta`` per ticker of the return panel (index included)."""
    return market_model(returns, "ticker", "return", "market_return")


def abnormal_return_panel(returns: DataFrame, models: DataFrame | None = None) -> DataFrame:
    """Add ``expected_return = alpha + beta * market_return`` and ``AR = return - expected``.

    A ticker without coefficients gets null in both columns. The model table
    has one row per ticker; Spark broadcasts it when its measured size is
    under the broadcast threshold and otherwise joins on the panel's existing
    partitioning by ticker.
    """
    if models is None:
        models = fit_market_model(returns)
    joined = returns.join(models, "ticker", "left")
    expected = F.col("alpha") + F.col("beta") * F.col("market_return")
    return (joined.withColumn("expected_return", expected)
            .withColumn("AR", F.col("return") - F.col("expected_return"))
            .select(*AR_COLUMNS))


def day_metrics(ar_panel: DataFrame, windows: Mapping[str, tuple[int, int]]) -> DataFrame:
    """Panel rows with their calendar-day CAR windows added."""
    return add_calendar_sums(ar_panel, "AR", "ticker", "date", windows)


def align(events: DataFrame, day_table: DataFrame, payload: list[str],
          spans: DataFrame | None = None) -> DataFrame:
    """As-of join: each event gets its ticker's latest panel day on or before its date.

    A weekend event moves back to the Friday, and an event after a ticker's
    last quote takes that last day, however old. Events with a null ticker or
    date, or dated before the ticker's first quote, get nulls.
    """
    return asof_join_days(events, day_table, "ticker", "event_date", "date", payload,
                          "trading_date", spans)


def aligned_events(events: DataFrame, returns: DataFrame) -> DataFrame:
    """Events with ``trading_date``, ``adj_close``, ``return`` and ``market_return``."""
    return align(events, returns, ALIGN_PAYLOAD).select(*ALIGNED_COLUMNS)


def _labeled_frame(events: DataFrame, ar_panel: DataFrame,
                   windows: Mapping[str, tuple[int, int]]) -> DataFrame:
    metrics = day_metrics(ar_panel, windows)
    payload = ALIGN_PAYLOAD + ["AR"] + list(windows)
    # Spans come from the AR panel itself (same keys and days), so the window
    # computation feeds only the calendar.
    spans = key_spans(ar_panel, "ticker", "date")
    return align(events, metrics, payload, spans).withColumnRenamed("AR", "AR_event")


def events_with_car(events: DataFrame, ar_panel: DataFrame) -> DataFrame:
    """Aligned events plus ``AR_event``, ``CAR_m1_p1`` and ``CAR_m5_p5``.

    All three are null for an event without a trading day.
    """
    return _labeled_frame(events, ar_panel, AROUND_WINDOWS).select(*CAR_COLUMNS)


def labeled_events(events: DataFrame, ar_panel: DataFrame) -> DataFrame:
    """Events with all CAR windows and the impact label.

    The post-event windows ``CAR_0_1``, ``CAR_0_3`` and ``CAR_0_5`` are 0.0 for an
    event without a trading day (while the windows around the event stay
    null), and ``impact_label`` grades ``abs(CAR_m1_p1)`` as High above 0.03,
    Medium above 0.01 and Low otherwise, a missing CAR being Low.
    """
    windows = {**AROUND_WINDOWS, **POST_WINDOWS}
    frame = _labeled_frame(events, ar_panel, windows)
    frame = frame.withColumns({name: F.coalesce(F.col(name), F.lit(0.0))
                               for name in POST_WINDOWS})
    return frame.withColumn("impact_label", impact_label("CAR_m1_p1")).select(*LABELED_COLUMNS)


def event_car_window(events: DataFrame, ar_panel: DataFrame, lo: int, hi: int) -> DataFrame:
    """CAR of each event over ``trading_date + lo .. trading_date + hi`` calendar days.

    0 when the window holds no AR and when the event has no trading day.
    """
    if lo > hi:
        raise ValueError(f"window start {lo} is after its end {hi}")
    frame = _labeled_frame(events, ar_panel, {"car": (lo, hi)})
    return frame.select("event_id", "ticker", "trading_date",
                        F.coalesce(F.col("car"), F.lit(0.0)).alias("car"))


def unpriced_tickers(events: DataFrame, panel: DataFrame) -> DataFrame:
    """Event tickers that never occur in the price panel, with their event counts.

    Events are counted per ticker first, so the anti join sees one row per
    ticker on each side.
    """
    counts = (events.where(F.col("ticker").isNotNull())
              .groupBy("ticker").agg(F.count(F.lit(1)).alias("n_events")))
    priced = panel.select("ticker").distinct()
    return counts.join(priced, "ticker", "left_anti")
