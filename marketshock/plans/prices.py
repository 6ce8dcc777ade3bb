"""The daily price panel and its returns.

The panel has one row per ticker and trading date, with the adjusted close.
It merges the vendor feed (restated batches, the latest delivery wins) with
single-ticker quote files in one aggregate keyed by ``(ticker, date)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketshock.operators.latest import latest_per_key
from marketshock.operators.windows import simple_returns
from marketshock.sources.quote_files import parse_quote_lines, skipped_lines
from marketshock.sources.quotes import MARKET_TICKER, normalized_quotes

PANEL_COLUMNS = ["date", "ticker", "adj_close"]
RETURN_COLUMNS = PANEL_COLUMNS + ["return", "market_return"]


def price_panel(quotes: DataFrame, quote_lines: DataFrame | None,
                listings: DataFrame) -> DataFrame:
    """Long daily panel ``date, ticker, adj_close`` from quote batches and quote files.

    Per ticker and date, a vendor row beats a file row; among vendor rows the
    latest ``loaded_at`` wins, ties to the larger ``batch_id``, even when its
    price is null; among file rows the first with a price counts. Rows with a null price
    stay in the panel.
    """
    vendor = (normalized_quotes(quotes, listings)
              .select("ticker", F.col("trade_date").alias("date"), "adj_close",
                      F.lit(1).alias("_source"), "loaded_at", "batch_id",
                      F.col("symbol").alias("_raw_symbol"),
                      F.lit(None).cast("int").alias("_line_no")))
    rows = vendor
    if quote_lines is not None:
        files, _ = parse_quote_lines(quote_lines)
        rows = rows.unionByName(
            files.select("ticker", "date", "adj_close", F.lit(0).alias("_source"),
                         F.lit(None).cast("timestamp").alias("loaded_at"),
                         F.lit(None).cast("long").alias("batch_id"),
                         F.lit(None).cast("string").alias("_raw_symbol"),
                         F.lit(None).cast("int").alias("_line_no")))
    latest = latest_per_key(rows, ["ticker", "date"],
                            ["_source", "loaded_at", "batch_id", "_raw_symbol", "_line_no"],
                            values=["adj_close"])
    return latest.select(*PANEL_COLUMNS)


def quoted_days(quotes: DataFrame, quote_lines: DataFrame, listings: DataFrame) -> DataFrame:
    """Distinct ``ticker, date`` pairs of the panel, without merging any prices."""
    files, _ = parse_quote_lines(quote_lines)
    vendor = normalized_quotes(quotes, listings).select("ticker", F.col("trade_date").alias("date"))
    return vendor.union(files.select("ticker", "date")).distinct()


def price_panel_skipped_lines(quote_lines: DataFrame) -> DataFrame:
    """Quote-file lines the panel skipped (blank or malformed), for the run report."""
    return skipped_lines(quote_lines)


def market_series(returns: DataFrame, market: str = MARKET_TICKER) -> DataFrame:
    """``date, market_return`` of the market index.

    One row per date (the panel is unique per ticker and date), so its size is
    bounded by the number of calendar days, not by the data volume: it is safe
    to broadcast to every task.
    """
    return (returns.where(F.col("ticker") == market)
            .select("date", F.col("return").alias("market_return")))


def return_panel(panel: DataFrame, market: str = MARKET_TICKER,
                 fill_forward: bool = True) -> DataFrame:
    """Add the daily simple ``return`` and the index's ``market_return`` of the same date.

    The index rows stay in the panel, with ``market_return`` equal to their own
    return. Dates on which the index has no row get a null market return.
    """
    with_ret = simple_returns(panel, "ticker", "date", "adj_close", "return", fill_forward)
    mkt = F.broadcast(market_series(with_ret, market))
    return with_ret.join(mkt, "date", "left").select(*RETURN_COLUMNS)


def price_panel_wide(panel: DataFrame, tickers: list[str] | None = None) -> DataFrame:
    """One row per date and one adjusted-close column per ticker, columns sorted by name.

    A cell holds the ticker's non-null price of that date. Dates and tickers
    without any non-null price are left out. The column set comes from the
    data unless ``tickers`` fixes it; a fixed list keeps the schema stable and
    skips the pass that discovers tickers.
    """
    priced = panel.where(F.col("adj_close").isNotNull())
    if tickers is None:
        tickers = [r[0] for r in priced.select("ticker").distinct().collect()]
    tickers = sorted(tickers)
    wide = priced.groupBy("date").pivot("ticker", tickers).agg(F.first("adj_close"))
    return wide.select("date", *[F.col(f"`{t}`") for t in tickers]).orderBy("date")
