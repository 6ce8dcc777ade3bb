"""Jobs over a folder of input tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

These are the study's entry points for schedulers and notebooks. Each reads
the Parquet tables it needs from ``data_dir`` (``<data_dir>/<table>.parquet``)
and returns a DataFrame. Jobs that read a derived table several times compute and
store that table before they return; the rest runs when the caller writes or
collects the result. Parameterised jobs take their parameters as keyword arguments with the
defaults documented on each function.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketshock.plans import benchmarks as be
from marketshock.plans import events as ev
from marketshock.plans import export, run
from marketshock.plans import features as fe
from marketshock.plans import impact as im
from marketshock.plans import indices as ix
from marketshock.plans import prices as pr
from marketshock.plans import publishers as pb
from marketshock.plans import reports as rp
from marketshock.plans import sales as sa
from marketshock.plans import study as st
from marketshock.session import materialize
from marketshock.sources import quotes as qs
from marketshock.sources.quote_files import parse_quote_lines
from marketshock.sources.tables import StudyTables, table_path
from marketshock.sources.versions import PublishedTable
from marketshock.streaming import events as se
from marketshock.streaming import quotes as sq
from marketshock.streaming.progress import stream_folder


def _tables(spark: SparkSession, data_dir: str) -> StudyTables:
    return StudyTables(spark, data_dir)


# -- prices -----------------------------------------------------------------

def price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long daily price panel of every ticker, the market index included."""
    t = _tables(spark, data_dir)
    return pr.price_panel(t.quotes, t.quote_lines, t.listings)


def _quoted_days(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return pr.quoted_days(t.quotes, t.quote_lines, t.listings)


def _stored_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price panel computed once and checkpointed for its several readers."""
    return materialize(price_panel(spark, data_dir))


def _stored_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The return panel computed once (one quote scan) and checkpointed."""
    return materialize(pr.return_panel(_stored_panel(spark, data_dir)))


def return_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price panel with daily simple returns and the market index return."""
    return pr.return_panel(_stored_panel(spark, data_dir))


def market_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market-model intercept and slope per ticker."""
    return st.fit_market_model(pr.return_panel(_stored_panel(spark, data_dir)))


def abnormal_return_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return panel with expected and abnormal returns."""
    return st.abnormal_return_panel(_stored_returns(spark, data_dir))


def _ar_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.abnormal_return_panel(_stored_returns(spark, data_dir))


def quote_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed daily closes parsed from the raw single-ticker quote files."""
    prices, _ = parse_quote_lines(_tables(spark, data_dir).quote_lines)
    return prices


def quote_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed quote-file lines set aside by the parser."""
    _, rejected = parse_quote_lines(_tables(spark, data_dir).quote_lines)
    return rejected


def quote_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current quotes: the latest delivered values per symbol and trading day.

    The merged table stays in ``out_dir``; a later run merges only files that have arrived since.
    """
    return sq.read_current_quotes(spark, _run_quote_stream(spark, data_dir, out_dir, "quotes"))


def quote_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker-days delivered in several batches, with the first and current close."""
    t = _tables(spark, data_dir)
    return qs.restatements(t.quotes, t.listings)


# -- events -----------------------------------------------------------------

def event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current typed event records with resolved tickers."""
    t = _tables(spark, data_dir)
    return ev.ingest_events(t.game_events, t.listings)


def _study_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current typed events without the long free-text columns, which no study job outputs."""
    t = _tables(spark, data_dir)
    return ev.ingest_events(t.game_events, t.listings, ev.STUDY_EVENT_COLUMNS)


def aligned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with their as-of trading day, price and returns."""
    return st.aligned_events(_study_events(spark, data_dir), _stored_returns(spark, data_dir))


def events_with_car(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned events with the event-day AR and the CARs around the event."""
    return st.events_with_car(_study_events(spark, data_dir),
                              _ar_panel(spark, data_dir))


def labeled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with every CAR window and the High/Medium/Low impact label."""
    return st.labeled_events(_study_events(spark, data_dir),
                             _ar_panel(spark, data_dir))


def event_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current raw event records: the latest record of each event, values unchanged.

    The merged table stays in ``out_dir``; a later run merges only files that have arrived since.
    """
    return se.read_current_events(spark, _run_event_stream(spark, data_dir, out_dir, "event_records", None))


def event_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events recorded more than once, and whether the sentiment changed."""
    return ev.event_corrections(_tables(spark, data_dir).game_events)


def late_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current event records written more than a week after the event."""
    return ev.late_records(_study_events(spark, data_dir))


def event_ticker_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved tickers of current events, null included, with counts."""
    return ev.event_ticker_counts(_study_events(spark, data_dir))


def publisher_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers whose events spell the publisher in more than one way."""
    return ev.publisher_spellings(_study_events(spark, data_dir))


def unpriced_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event tickers without any price row, with their event counts."""
    return st.unpriced_tickers(_study_events(spark, data_dir), _quoted_days(spark, data_dir))


def events_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw event records."""
    return sa.events_null_profile(_tables(spark, data_dir).game_events)


def classify_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event class of every current event by ordered keyword rules."""
    records = ev.current_event_records(_tables(spark, data_dir).game_events,
                                       ["event_id", "event_type", "recorded_at"])
    return rp.classify_events(records)


def check_impact_domain(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Analysts' impact values outside low, medium and high after cleaning.

    With ``strict``, such values fail the run instead.
    """
    records = ev.current_event_records(_tables(spark, data_dir).game_events,
                                       ["event_id", "impact_expectation_manual", "recorded_at"])
    if strict:
        fe.assert_label_domain(records, "impact_expectation_manual")
    return fe.label_violations(records, "impact_expectation_manual")


def sales_event_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total global sales of the game that each event names."""
    t = _tables(spark, data_dir)
    return im.sales_event_link(_study_events(spark, data_dir), t.title_links, t.title_sales)


def confounded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose return windows overlap those of other events of the same ticker."""
    return im.confounded_events(labeled_events(spark, data_dir))


def expected_event_impact(spark: SparkSession, data_dir: str, errors_path: str | None = None) -> DataFrame:
    """Mean abnormal return of the earlier events of each event's class, beside its own.

    A table published at ``errors_path`` (default: a folder under the work folder of ``data_dir``) tells
    how far off it is on average, beside always expecting zero.
    """
    expected = materialize(im.expected_event_impact(labeled_events(spark, data_dir)))
    PublishedTable(spark, errors_path or f"{run.work_dir(spark, data_dir)}/published/expectation_errors").publish_table(
        im.expectation_errors(expected))
    return expected


def event_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with overlapping return windows merged into episodes, each with one abnormal return."""
    ar = materialize(_ar_panel(spark, data_dir))
    return im.event_episodes(st.labeled_events(_study_events(spark, data_dir), ar), ar)


def rival_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the shares of all other publishers moved around each event."""
    ar = materialize(_ar_panel(spark, data_dir))
    return im.rival_response(st.labeled_events(_study_events(spark, data_dir), ar), ar, qs.MARKET_TICKER)


def event_placebo_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of a ticker's other days whose abnormal return is as large as the event's."""
    ar = materialize(_ar_panel(spark, data_dir))
    labeled = st.labeled_events(_study_events(spark, data_dir), ar)
    return im.event_placebo_test(labeled, ar)


# -- other benchmarks -------------------------------------------------------------

def prior_model_car(spark: SparkSession, data_dir: str, days: int = 365) -> DataFrame:
    """Abnormal returns of events against a market model of the ``days`` before each."""
    returns = _stored_returns(spark, data_dir)
    return be.prior_model_car(st.aligned_events(_study_events(spark, data_dir), returns), returns, days)


def peer_abnormal_returns(spark: SparkSession, data_dir: str, k: int = 5, common_days: int = 250,
                          peers_path: str | None = None) -> DataFrame:
    """Event returns against those of the ``k`` tickers that usually move most like the event's own.

    The peers and their correlations are published at ``peers_path`` (default: a folder under the
    work folder of ``data_dir``).
    """
    returns = _stored_returns(spark, data_dir)
    table = PublishedTable(spark, peers_path or f"{run.work_dir(spark, data_dir)}/published/peers")
    peers = spark.read.parquet(table.publish_table(be.peers(returns, k, common_days)))
    return be.peer_abnormal_returns(st.aligned_events(_study_events(spark, data_dir), returns), returns, peers)


def beta_breaks(spark: SparkSession, data_dir: str, least_days: int = 250) -> DataFrame:
    """Date on which each ticker's relation to the market changed most."""
    return be.beta_breaks(pr.return_panel(_stored_panel(spark, data_dir)), least_days)


def scaled_abnormal_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily abnormal returns in units of their ticker's changing volatility."""
    return be.scaled_abnormal_returns(_ar_panel(spark, data_dir))


# -- event windows and reports ------------------------------------------------

def event_car_window(spark: SparkSession, data_dir: str, lo: int = -3, hi: int = 3) -> DataFrame:
    """CAR of each event over ``trading_date + lo .. + hi`` calendar days (default -3..3)."""
    return st.event_car_window(_study_events(spark, data_dir),
                               abnormal_return_panel(spark, data_dir), lo, hi)


def mean_car_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap interval of the mean abnormal return per event class."""
    return rp.mean_car_interval(materialize(labeled_events(spark, data_dir)))


def event_alignment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events aligned to an earlier trading day, with the gap in days."""
    return rp.event_alignment_gaps(aligned_events(spark, data_dir))


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled events per impact label."""
    return rp.label_counts(labeled_events(spark, data_dir))


def mean_car_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CAR around the event per raw event type."""
    return rp.mean_car_by_type(labeled_events(spark, data_dir))


def mean_car_by_event_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, label mix and mean abnormal returns per event class."""
    return rp.mean_car_by_event_class(labeled_events(spark, data_dir))


def car_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean CARs per cleaned sentiment."""
    return rp.car_by_sentiment(labeled_events(spark, data_dir))


def manual_vs_computed_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysts' expected impact against the computed label."""
    return rp.manual_vs_computed_impact(labeled_events(spark, data_dir))


def ticker_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: events, alignment, mean CAR, label mix, model coefficients."""
    returns = _stored_returns(spark, data_dir)
    ar = st.abnormal_return_panel(returns)
    labeled = st.labeled_events(_study_events(spark, data_dir), ar)
    return rp.ticker_event_summary(labeled, st.fit_market_model(returns))


def largest_car_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten events of highest and ten of lowest CAR around the event."""
    return rp.largest_car_events(labeled_events(spark, data_dir))


def search_events(spark: SparkSession, data_dir: str, pattern: str = "_20(19|20)_") -> DataFrame:
    """Labeled events whose id matches ``pattern`` ignoring case (default: 2019 and 2020 ids)."""
    return rp.search_events(labeled_events(spark, data_dir), pattern)


def car_box_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of CAR per raw event type."""
    return rp.car_box_by(materialize(labeled_events(spark, data_dir)), "event_type")


def car_box_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of CAR per ticker."""
    return rp.car_box_by(materialize(labeled_events(spark, data_dir)), "ticker")


def car_box_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of CAR of flagship-studio events and the rest."""
    return rp.car_box_by_flag(materialize(labeled_events(spark, data_dir)))


def car_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-bin histogram of CAR around the event."""
    return rp.car_histogram(materialize(labeled_events(spark, data_dir)), "CAR_m1_p1")


def ar_event_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-bin histogram of the event-day abnormal return."""
    return rp.car_histogram(materialize(labeled_events(spark, data_dir)), "AR_event")


def car_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density curve of CAR around the event on a 200-point grid."""
    return rp.car_density(materialize(labeled_events(spark, data_dir)), "CAR_m1_p1")


def approx_ar_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of daily abnormal returns per ticker."""
    return rp.approx_ar_quantiles(abnormal_return_panel(spark, data_dir))


def event_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility index level on each aligned event's trading day, with its CAR."""
    return rp.event_volatility(labeled_events(spark, data_dir),
                               _tables(spark, data_dir).index_closes)


def car_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of CAR on volatility and event-class indicators."""
    return rp.car_regression(materialize(labeled_events(spark, data_dir)),
                             _tables(spark, data_dir).index_closes)


def car_fixed_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of CAR on game sales, volatility and event class, with effects for franchises and publishers."""
    t = _tables(spark, data_dir)
    labeled = materialize(labeled_events(spark, data_dir))
    return rp.car_fixed_effects(labeled, t.index_closes, im.sales_event_link(labeled, t.title_links, t.title_sales))


def car_regression_holdout(spark: SparkSession, data_dir: str,
                           cutoff: str = "2022-01-01") -> DataFrame:
    """Fit of the CAR regression on events before ``cutoff`` scored on both sides of it."""
    return rp.car_regression_holdout(materialize(labeled_events(spark, data_dir)),
                                     _tables(spark, data_dir).index_closes, cutoff)


def price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, date range and null prices per ticker of the panel."""
    return rp.price_coverage(price_panel(spark, data_dir))


def missing_quote_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market trading days without a price row, per ticker."""
    return rp.missing_quote_days(materialize(_quoted_days(spark, data_dir)))


def price_panel_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per date, one adjusted-close column per ticker."""
    return pr.price_panel_wide(price_panel(spark, data_dir))


def select_quotes(spark: SparkSession, data_dir: str, symbols=None,
                  start: str = "2015-01-01", end: str = "2020-01-01") -> DataFrame:
    """Closes of chosen symbols over ``[start, end)``; default: every listed stock and index."""
    t = _tables(spark, data_dir)
    listings = t.listings
    if symbols is None:
        symbols = listings.where(listings.kind.isin("stock", "index")).select("symbol")
    return qs.select_quotes(qs.current_quotes(t.quotes, listings), symbols, start, end)


# -- features -------------------------------------------------------------------

def ml_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag, numeric features and coded label of labeled events."""
    return fe.numeric_features(materialize(labeled_events(spark, data_dir)))


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category levels encoded by the feature table, with the dropped base levels."""
    return fe.category_levels(labeled_events(spark, data_dir))


def ml_dataset(spark: SparkSession, data_dir: str, clean_text: bool = True) -> DataFrame:
    """Feature table with numeric features, coded label and category indicators.

    Without ``clean_text``, categories are encoded as the analysts typed them.
    """
    return fe.ml_dataset(materialize(labeled_events(spark, data_dir)), clean_text=clean_text)


def training_matrix(spark: SparkSession, data_dir: str, target_path: str | None = None) -> DataFrame:
    """Features of complete labeled events in long form; their targets go to a table of their own.

    The target table is written to ``target_path``, a new folder (default: one under the
    work folder of ``data_dir``).
    """
    features, target = fe.training_matrix(materialize(labeled_events(spark, data_dir)))
    target.write.parquet(target_path or f"{run.work_dir(spark, data_dir)}/training_targets/{uuid.uuid4().hex}")
    return features


def impact_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of a logistic-regression model of the impact label."""
    return fe.impact_classifier(materialize(labeled_events(spark, data_dir)))


# -- sales and releases -----------------------------------------------------------

def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent sales rows of listed publishers."""
    t = _tables(spark, data_dir)
    return sa.clean_sales(t.title_sales, t.listings)


def publisher_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed publisher that each spelling of a publisher most resembles."""
    t = _tables(spark, data_dir)
    return pb.publisher_match(t.title_sales, t.game_events, t.listings)


def sales_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each sales cleaning step."""
    t = _tables(spark, data_dir)
    return sa.sales_filter_funnel(t.title_sales, t.listings)


def sales_publisher_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sales rows and totals per publisher."""
    return sa.sales_publisher_counts(clean_sales(spark, data_dir))


def sales_by_publisher_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sales rows and totals per publisher and year."""
    return sa.sales_by_publisher_year(clean_sales(spark, data_dir))


def sales_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution summary of cleaned global sales."""
    return sa.sales_describe(clean_sales(spark, data_dir))


def sales_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw sales chart."""
    return sa.sales_null_profile(_tables(spark, data_dir).title_sales)


def sales_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year range and missing years of the raw sales chart."""
    return sa.sales_year_coverage(_tables(spark, data_dir).title_sales)


def sales_region_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows whose global figure disagrees with the regional sum."""
    return sa.sales_region_mismatch(_tables(spark, data_dir).title_sales)


def release_year_viability(spark: SparkSession, data_dir: str, cutoff: int = 2013) -> DataFrame:
    """Year range of parsed release dates and counts from ``cutoff`` on."""
    return sa.release_year_viability(_tables(spark, data_dir).release_stats, cutoff)


# -- indices --------------------------------------------------------------------------

def index_series(spark: SparkSession, data_dir: str, name: str = "GVX") -> DataFrame:
    """One index of the wide index table as a date-ordered series (default GVX)."""
    return ix.index_series(_tables(spark, data_dir).index_closes, name)


def unpivot_index_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide index table as long rows, missing values kept."""
    return ix.unpivot_index_closes(_tables(spark, data_dir).index_closes)


def index_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciliation of the index table's market closes with the vendor feed."""
    t = _tables(spark, data_dir)
    return ix.index_consistency(t.index_closes, qs.current_quotes(t.quotes, t.listings))


# -- runs and exports -------------------------------------------------------------------

def event_study_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole study from raw tables to labeled events, writing every intermediate table.

    Tables go to ``out_dir`` (default: a folder under the shared checkpoint
    folder named by the inputs); a restarted run resumes after the last
    completed table.
    """
    return run.run_event_study(spark, data_dir, out_dir)


def export_labeled_events_csv(spark: SparkSession, data_dir: str,
                              path: str | None = None) -> DataFrame:
    """Labeled events published as semicolon-separated text, returned as read back.

    The export replaces an earlier one at ``path`` (default: a folder under the work folder of
    ``data_dir``); ``plans.export.read_exported_events`` reads the latest.
    """
    path = path or f"{run.work_dir(spark, data_dir)}/exports/labeled_events_csv"
    return export.export_labeled_events(labeled_events(spark, data_dir), path)


def study_revisions(spark: SparkSession, data_dir: str, cutoff: str = "2020-01-01 00:00:00",
                    path: str | None = None) -> DataFrame:
    """How quotes and event records since ``cutoff`` changed each event's abnormal return and label.

    The study is published twice at ``path`` (default: a folder under the work folder of ``data_dir``):
    as it was known before the cutoff, then from all rows, which stays the current version.
    """
    t = _tables(spark, data_dir)
    table = PublishedTable(spark, path or f"{run.work_dir(spark, data_dir)}/published/labeled_events")

    def publish(quotes: DataFrame, records: DataFrame) -> DataFrame:
        returns = materialize(pr.return_panel(materialize(pr.price_panel(quotes, t.quote_lines, t.listings))))
        events = ev.ingest_events(records, t.listings, ev.STUDY_EVENT_COLUMNS)
        return spark.read.parquet(table.publish_table(st.labeled_events(events, st.abnormal_return_panel(returns))))

    known = F.lit(cutoff).cast("timestamp")
    old = publish(t.quotes.where(F.col("loaded_at") < known), t.game_events.where(F.col("recorded_at") < known))
    return export.revisions(old, publish(t.quotes, t.game_events))


# -- streams ------------------------------------------------------------------------------

# A stream's tables and progress stay below ``out_dir``, by default a folder that depends on
# the data path alone, so a later run reads only files that have arrived since. A file that was
# rewritten makes the stream begin anew.

#: Files that a stream takes in one micro-batch.
FILES_PER_BATCH = 200
#: New micro-batches after which a stream's tables are compacted.
COMPACT_EVERY = 50


def _run_quote_stream(spark: SparkSession, data_dir: str, out_dir: str | None, result: str) -> str:
    """Stream the vendor files into the tables up to ``result``: quotes, panel, returns or alerts."""
    quotes, listings = table_path(data_dir, "quotes"), table_path(data_dir, "listings")
    out = stream_folder(spark, out_dir or f"{run.work_dir(spark, data_dir)}/streams/{result}", quotes, [listings])
    sq.run_quote_stream(spark, quotes, _tables(spark, data_dir).listings, out, FILES_PER_BATCH,
                        with_returns=result in ("returns", "alerts"), with_panel=result != "quotes",
                        with_alerts=result == "alerts").awaitTermination()
    sq.compact_quote_tables(spark, out, COMPACT_EVERY)
    return out


def quote_stream_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Price panel maintained by streaming the vendor quote batches (restatements applied)."""
    return sq.read_stream_panel(spark, _run_quote_stream(spark, data_dir, out_dir, "panel"))


def quote_stream_returns(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily and market returns maintained by streaming the vendor quote batches."""
    return sq.read_stream_returns(spark, _run_quote_stream(spark, data_dir, out_dir, "returns"))


def return_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily returns unusually large for their ticker's recent volatility, kept current while quotes stream in."""
    return sq.read_alerts(spark, _run_quote_stream(spark, data_dir, out_dir, "alerts"))


def _run_event_stream(spark: SparkSession, data_dir: str, out_dir: str | None, name: str,
                      returns: DataFrame | None) -> str:
    # Events are aligned to prices as they were, so other prices mean that all must be aligned again.
    joined = [] if returns is None else [table_path(data_dir, t) for t in ("listings", "quotes", "quote_lines")]
    records = table_path(data_dir, "game_events")
    out = stream_folder(spark, out_dir or f"{run.work_dir(spark, data_dir)}/streams/{name}", records, joined)
    se.run_event_stream(spark, records, _tables(spark, data_dir).listings, returns, out, FILES_PER_BATCH).awaitTermination()
    se.compact_event_tables(spark, out, COMPACT_EVERY)
    return out


def event_stream_alignment(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Events aligned to prices as their records stream in, corrections applied."""
    returns = _stored_returns(spark, data_dir)
    return se.read_stream_aligned(spark, _run_event_stream(spark, data_dir, out_dir, "events", returns))


def caar_by_day(spark: SparkSession, data_dir: str, lo: int = -5, hi: int = 5) -> DataFrame:
    """Average and cumulative average abnormal return per calendar day around events."""
    returns = _stored_returns(spark, data_dir)
    aligned = st.aligned_events(_study_events(spark, data_dir), returns)
    return rp.caar_by_day(aligned, st.abnormal_return_panel(returns), lo, hi)


def car_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """t-statistics of the mean CAR around the event per event class."""
    return rp.car_significance(labeled_events(spark, data_dir))
