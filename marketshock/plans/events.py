"""Event records: the current record per event, typed dates and resolved tickers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketshock.functions.dates import parse_dayfirst_date
from marketshock.functions.text import upper_ticker
from marketshock.operators.latest import latest_per_key
from marketshock.schemas import EVENT_COLUMNS
from marketshock.sources.quotes import apply_aliases

RAW_EVENT_COLUMNS = EVENT_COLUMNS

#: Long free-text columns of event records (links and analysts' notes, up to
#: thousands of words). Jobs that do not output them leave them out before the
#: de-duplication, so they are neither read from storage nor shuffled.
TEXT_COLUMNS = ("source_url", "notes")

#: Event columns the study itself uses: every column but the long free text.
STUDY_EVENT_COLUMNS = [c for c in EVENT_COLUMNS if c not in TEXT_COLUMNS]


def current_event_records(game_events: DataFrame,
                          columns: Sequence[str] = RAW_EVENT_COLUMNS) -> DataFrame:
    """One raw record per ``event_id``: the one with the latest ``recorded_at``.

    Exact repeats count once. Values are copied unchanged, white space and
    case included, and the result does not depend on the arrival order.
    ``columns`` (which must hold ``event_id`` and ``recorded_at``) chooses the
    columns kept; records equal in ``event_id`` and ``recorded_at`` are copies,
    so the choice does not change which record wins.
    """
    columns = list(columns)
    values = [c for c in columns if c != "event_id"]
    latest = latest_per_key(game_events.select(*columns), ["event_id"], ["recorded_at"],
                            values=values)
    return latest.select(*columns)


def stock_publishers(listings: DataFrame) -> DataFrame:
    """``(_pub_name, _pub_symbol)`` of listed stocks, one symbol per publisher name."""
    return (listings.where(F.col("kind") == "stock")
            .where(F.col("publisher").isNotNull())
            .groupBy(F.col("publisher").alias("_pub_name"))
            .agg(F.min("symbol").alias("_pub_symbol")))


def resolve_tickers(events: DataFrame, listings: DataFrame) -> DataFrame:
    """Ticker of each event from its publisher and typed ticker.

    When the publisher exactly equals a listed stock's publisher, that stock's
    symbol; otherwise the typed ticker upper-cased but not trimmed (a padded
    ticker then matches no price, which the unpriced-ticker report shows).
    A foreign-line symbol is then replaced by its main symbol.
    """
    pubs = stock_publishers(listings)
    joined = events.join(pubs, F.col("publisher") == F.col("_pub_name"), "left")
    resolved = joined.withColumn("ticker", F.coalesce(F.col("_pub_symbol"),
                                                      upper_ticker("ticker")))
    return apply_aliases(resolved.drop("_pub_name", "_pub_symbol"), "ticker", listings)


def ingest_events(game_events: DataFrame, listings: DataFrame,
                  columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """Current typed events: latest record, ``event_date`` parsed, ticker resolved.

    ``columns`` chooses the output columns (``STUDY_EVENT_COLUMNS`` leaves the
    long free text out); ``event_id``, ``event_date``, ``publisher``, ``ticker``
    and ``recorded_at`` are needed.
    """
    current = current_event_records(game_events, columns)
    typed = current.withColumn("event_date", parse_dayfirst_date("event_date"))
    return resolve_tickers(typed, listings).select(*columns)


def unparsed_event_dates(game_events: DataFrame, listings: DataFrame) -> DataFrame:
    """Count of current events whose date text did not parse (one row)."""
    current = current_event_records(game_events)
    bad = parse_dayfirst_date("event_date").isNull()
    return current.agg(F.count_if(bad).alias("n_unparsed_dates"),
                       F.count(F.lit(1)).alias("n_events"))


def event_ticker_counts(events: DataFrame) -> DataFrame:
    """Distinct resolved tickers, null included, with their event counts."""
    return events.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_events"))


def publisher_spellings(events: DataFrame) -> DataFrame:
    """Tickers whose events spell the publisher in two or more ways.

    Spellings are compared exactly and listed once each in code-point order.
    Distinct ``(ticker, publisher)`` pairs are formed first, so the list per
    ticker holds spellings, not events.
    """
    pairs = (events.where(F.col("ticker").isNotNull() & F.col("publisher").isNotNull())
             .select("ticker", "publisher").distinct())
    per = pairs.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_spellings"),
                                      F.sort_array(F.collect_list("publisher")).alias("spellings"))
    return per.where(F.col("n_spellings") >= 2)


def late_records(events: DataFrame, min_lag_days: int = 7) -> DataFrame:
    """Current records written more than ``min_lag_days`` after the event date."""
    lag = F.datediff(F.to_date("recorded_at"), F.col("event_date"))
    return (events.where(F.col("event_date").isNotNull())
            .select("event_id", "ticker", "event_date", "recorded_at",
                    lag.cast("int").alias("lag_days"))
            .where(F.col("lag_days") > min_lag_days))


def event_corrections(game_events: DataFrame) -> DataFrame:
    """Events recorded more than once with different content.

    ``sentiment_changed`` compares the sentiment of the last record with that of
    the first, null-safe, case and spaces significant.
    """
    # Records equal in (event_id, recorded_at) are copies, so recorded_at
    # identifies a record within its event and no full-row de-duplication
    # (a shuffle of the long note texts) is needed.
    per = game_events.groupBy("event_id").agg(
        F.count_distinct("recorded_at").alias("n_records"),
        F.min("recorded_at").alias("first_recorded_at"),
        F.max("recorded_at").alias("last_recorded_at"),
        F.min_by(F.struct("sentiment"), "recorded_at").alias("_first"),
        F.max_by(F.struct("sentiment"), "recorded_at").alias("_last"))
    changed = ~F.col("_first.sentiment").eqNullSafe(F.col("_last.sentiment"))
    return (per.where(F.col("n_records") >= 2)
            .select("event_id", "n_records", "first_recorded_at", "last_recorded_at",
                    changed.alias("sentiment_changed")))
