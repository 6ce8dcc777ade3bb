"""Quote batches as a stream: the current quotes, the price panel and the returns kept current.

Each micro-batch of vendor rows is merged into the current-quotes log
(partitioned by trading year; a vendor batch covers one year, so a
micro-batch usually touches one partition). The quotes whose current value
changed go to the panel log, and the returns of their tickers are recomputed
from the earliest touched year on: a restated price changes later returns of its
ticker (carried prices and the previous-row rule). The carried price at the
start of that year comes from one aggregate over the earlier years. Only if the
index itself changed do the other tickers' rows take a new market return. Only
return rows that differ from the current ones are appended.

On request, returns that are unusually large for their ticker's recent volatility raise alerts.
The alerts of a ticker are worked out again whenever one of its returns changes; those that the
current quotes no longer justify are withdrawn.

All tables are append-only logs read as "latest version per key"
(``streaming/sinks.py``). Progress lives in the stream's checkpoint folder: a
restarted stream neither loses nor repeats input files, and a replayed
micro-batch appends rows equal to those it appended before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketshock import schemas
from marketshock.plans.benchmarks import with_volatility
from marketshock.plans.prices import PANEL_COLUMNS, RETURN_COLUMNS
from marketshock.session import materialize
from marketshock.sources.quotes import MARKET_TICKER, QUOTE_VALUES, normalized_quotes
from marketshock.streaming.sinks import (
    append_rows,
    changed_rows,
    compact,
    current_rows,
    partition_values,
    stream_source_path,
    upsert,
)

CURRENT_COLUMNS = ["symbol", "trade_date", *QUOTE_VALUES, "_raw_symbol", "year"]


def quote_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Vendor quote files under ``path`` as a stream, ``files_per_batch`` files at a time."""
    return (spark.readStream.schema(schemas.QUOTES)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(stream_source_path(spark, path)))


def returns_from_year(panel: DataFrame, first_year: int,
                      market: str = MARKET_TICKER) -> DataFrame:
    """Return-panel rows dated in ``first_year`` or later, computed with carried history.

    Equals ``return_panel`` of the whole panel restricted to those years: the
    price carried into the first year (the latest non-null price before it)
    comes from one aggregate over the earlier years.
    """
    year = F.year("date")
    before = panel.where(year < first_year)
    carry = (before.where(F.col("adj_close").isNotNull())
             .groupBy("ticker").agg(F.max_by("adj_close", "date").alias("_carry")))
    recent = panel.where(year >= first_year).join(carry, "ticker", "left")
    w = Window.partitionBy("ticker").orderBy("date")
    f = F.coalesce(F.last("adj_close", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.col("_carry"))
    with_f = recent.withColumn("_f", f)
    prev = F.coalesce(F.lag("_f").over(w), F.col("_carry"))
    with_ret = (with_f.withColumn("_prev", prev)
                .withColumn("return", F.when(F.col("_prev") != 0,
                                             F.col("_f") / F.col("_prev") - 1))
                .drop("_f", "_prev", "_carry"))
    mkt = F.broadcast(with_ret.where(F.col("ticker") == market)
                      .select("date", F.col("return").alias("market_return")))
    return with_ret.join(mkt, "date", "left").select(*RETURN_COLUMNS)


def refreshed_returns(panel: DataFrame, changed: DataFrame, old: DataFrame | None, first_year: int,
                      market: str = MARKET_TICKER) -> DataFrame:
    """Return rows from ``first_year`` on that a change of quotes can have altered.

    ``changed`` has the changed quotes' ``symbol``, ``old`` the rows as they stood before,
    None if there were none.
    """
    with_index = panel.sparkSession.createDataFrame([(market,)], "ticker string")
    touched = changed.select(F.col("symbol").alias("ticker")).union(with_index).distinct()
    rows = (returns_from_year(panel.join(touched, "ticker", "left_semi"), first_year, market)
            .withColumn("year", F.year("date")))
    if old is None or changed.where(F.col("symbol") == market).isEmpty():
        return rows
    index = F.broadcast(rows.where(F.col("ticker") == market).select("date", "market_return"))
    others = old.join(touched, "ticker", "left_anti").drop("market_return").join(index, "date", "left")
    return rows.unionByName(others)


class QuoteStreamTables:
    """Folder layout of the tables a quote stream maintains."""

    def __init__(self, out_dir: str):
        self.out_dir = out_dir.rstrip("/")
        self.current = f"{self.out_dir}/current_quotes"
        self.panel = f"{self.out_dir}/price_panel"
        self.returns = f"{self.out_dir}/return_panel"
        self.alerts = f"{self.out_dir}/return_alerts"
        self.checkpoint = f"{self.out_dir}/_stream_checkpoint"


#: A return beyond so many times the volatility before it raises an alert.
ALERT_TIMES = 3
ALERT_COLUMNS = ["ticker", "date", "return", "volatility"]


def unusual_returns(returns: DataFrame, times: float = ALERT_TIMES) -> DataFrame:
    """Returns larger than ``times`` their ticker's volatility up to the day before."""
    known = returns.where("return IS NOT NULL AND ticker IS NOT NULL")
    return (with_volatility(known, "return").where("volatility > 0")
            .where(F.abs("return") > times * F.col("volatility")).select(*ALERT_COLUMNS))


def update_alerts(spark: SparkSession, changed: DataFrame, tables: QuoteStreamTables, version: int) -> None:
    """Raise and withdraw alerts of the tickers in ``changed``, whose returns have changed."""
    tickers = changed.select("ticker").distinct()
    returns = current_rows(spark, tables.returns, ["ticker", "date"], RETURN_COLUMNS)
    if returns is None:
        return
    now = unusual_returns(returns.join(tickers, "ticker", "left_semi")).withColumn("active", F.lit(True))
    old = current_rows(spark, tables.alerts, ["ticker", "date"], [*ALERT_COLUMNS, "active"], before_version=version)
    if old is not None:
        old = materialize(old.where("active").join(tickers, "ticker", "left_semi"))
        now = materialize(now)
        withdrawn = old.join(now, ["ticker", "date"], "left_anti").withColumn("active", F.lit(False))
        now = changed_rows(now, old).unionByName(withdrawn)
    append_rows(now.withColumn("year", F.year("date")), tables.alerts, "year", version)


def merge_quote_batch(spark: SparkSession, batch: DataFrame, listings: DataFrame,
                      tables: QuoteStreamTables, version: int, with_returns: bool = True,
                      with_panel: bool = True, with_alerts: bool = False) -> None:
    """Merge one micro-batch of vendor rows into the current quotes, panel and returns.

    ``version`` is the micro-batch number; it orders the appended rows. Without the panel
    there are no returns either.
    """
    norm = (normalized_quotes(batch, listings)
            .select(F.col("ticker").alias("symbol"), "trade_date", *QUOTE_VALUES,
                    F.col("symbol").alias("_raw_symbol"),
                    F.year("trade_date").alias("year")))
    changed = upsert(spark, norm, tables.current, ["symbol", "trade_date"],
                     ["loaded_at", "batch_id", "_raw_symbol"], "year", version)
    years = partition_values(changed, "year")
    if not years or not with_panel:
        return
    panel_rows = changed.select(F.col("trade_date").alias("date"),
                                F.col("symbol").alias("ticker"), "adj_close", "year")
    append_rows(panel_rows, tables.panel, "year", version)
    if with_returns:
        first = min(years)
        panel = _current_panel(spark, tables)
        # Rows of untouched years after the first touched one can change too
        # (carried prices, index returns), so every year from it on is compared.
        old = current_rows(spark, tables.returns, ["ticker", "date"], [*RETURN_COLUMNS, "year"],
                           where=F.col("year") >= first, before_version=version)
        rows = refreshed_returns(panel, changed, old, first)
        changed_returns = changed_rows(rows, old)
        if with_alerts:
            changed_returns = materialize(changed_returns)
        append_rows(changed_returns, tables.returns, "year", version)
        if with_alerts:
            update_alerts(spark, changed_returns, tables, version)


def run_quote_stream(spark: SparkSession, quotes_path: str, listings: DataFrame, out_dir: str,
                     files_per_batch: int = 1, with_returns: bool = True,
                     available_now: bool = True, with_panel: bool = True, with_alerts: bool = False):
    """Start the quote stream; with ``available_now`` it processes what exists and stops."""
    tables = QuoteStreamTables(out_dir)

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        merge_quote_batch(spark, batch, listings, tables, epoch_id, with_returns, with_panel, with_alerts)

    writer = (quote_stream(spark, quotes_path, files_per_batch).writeStream
              .foreachBatch(on_batch).option("checkpointLocation", tables.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def compact_quote_tables(spark: SparkSession, out_dir: str, every: int = 1) -> int:
    """Compact the tables below ``out_dir`` that have ``every`` new micro-batches; returns how many did."""
    tables = QuoteStreamTables(out_dir)
    done = [compact(spark, tables.current, ["symbol", "trade_date"], "year", every)]
    done += [compact(spark, path, ["ticker", "date"], "year", every)
             for path in (tables.panel, tables.returns, tables.alerts)]
    return sum(done)


def _current_panel(spark: SparkSession, tables: QuoteStreamTables) -> DataFrame:
    panel = current_rows(spark, tables.panel, ["ticker", "date"], PANEL_COLUMNS)
    return panel if panel is not None else spark.createDataFrame([], schemas.PRICE_PANEL)


def read_stream_panel(spark: SparkSession, out_dir: str) -> DataFrame:
    """The price panel a quote stream maintains under ``out_dir``."""
    return _current_panel(spark, QuoteStreamTables(out_dir))


def read_stream_returns(spark: SparkSession, out_dir: str) -> DataFrame:
    """The return panel a quote stream maintains under ``out_dir``."""
    returns = current_rows(spark, QuoteStreamTables(out_dir).returns, ["ticker", "date"],
                           RETURN_COLUMNS)
    if returns is None:
        return spark.createDataFrame(
            [], "date date, ticker string, adj_close double, return double, "
                "market_return double")
    return returns


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts that the current quotes justify."""
    alerts = current_rows(spark, QuoteStreamTables(out_dir).alerts, ["ticker", "date"], [*ALERT_COLUMNS, "active"])
    if alerts is None:
        return spark.createDataFrame([], "ticker string, date date, return double, volatility double")
    return alerts.where("active").select(*ALERT_COLUMNS)


def read_current_quotes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current vendor quotes a quote stream maintains under ``out_dir``."""
    columns = ["symbol", "trade_date", *QUOTE_VALUES]
    current = current_rows(spark, QuoteStreamTables(out_dir).current, columns[:2], columns)
    return spark.createDataFrame([], schemas.QUOTES).select(*columns) if current is None else current
