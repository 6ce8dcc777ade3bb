"""Vendor quote batches: symbol normalisation and the current value per day.

A vendor batch covers up to nine symbols and the market index for one year.
Batches are re-delivered with restated adjusted closes; the latest
``loaded_at`` (then the larger ``batch_id``) holds the current value. Some
batches spell symbols in lower case, with a trailing space, or with the
foreign line symbol of a stock (``listings.alias_of`` names the main symbol).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketshock.functions.text import clean_symbol, nan_to_null
from marketshock.operators.latest import latest_per_key

#: Ticker of the market index in the quote feed.
MARKET_TICKER = "^GIX"

QUOTE_VALUES = ["open", "high", "low", "close", "adj_close", "volume", "batch_id", "loaded_at"]


def alias_table(listings: DataFrame) -> DataFrame:
    """Symbols that are foreign lines of another symbol: ``(_alias_symbol, _alias_of)``.

    Listings are reference data (hundreds of rows per exchange), so the join
    that applies them is planned by Spark's size check as a broadcast join.
    """
    # Listing symbols are unique, so each symbol has at most one main symbol.
    return (listings.where(F.col("alias_of").isNotNull())
            .select(F.col("symbol").alias("_alias_symbol"), F.col("alias_of").alias("_alias_of")))


def apply_aliases(df: DataFrame, column: str, listings: DataFrame) -> DataFrame:
    """Replace values of ``column`` that are foreign-line symbols by their main symbol."""
    aliases = alias_table(listings)
    joined = df.join(aliases, F.col(column) == F.col("_alias_symbol"), "left")
    return (joined.withColumn(column, F.coalesce(F.col("_alias_of"), F.col(column)))
            .drop("_alias_symbol", "_alias_of"))


def normalized_quotes(quotes: DataFrame, listings: DataFrame) -> DataFrame:
    """Quotes with ``ticker``: the symbol trimmed, upper-cased and alias-resolved.

    The raw ``symbol`` is kept for tie-breaking and audits; NaN adjusted closes
    become null.
    """
    staged = (quotes.withColumn("ticker", clean_symbol("symbol"))
              .withColumn("adj_close", nan_to_null("adj_close")))
    return apply_aliases(staged, "ticker", listings)


def current_quotes(quotes: DataFrame, listings: DataFrame) -> DataFrame:
    """Latest delivered values per symbol and trading day (the merged quotes table).

    The winner is the row with the latest ``loaded_at``, ties to the larger
    ``batch_id``; the raw symbol breaks any remaining tie, so the result does
    not depend on the order of batches or on replays.
    """
    norm = normalized_quotes(quotes, listings).withColumnRenamed("symbol", "_raw_symbol")
    latest = latest_per_key(norm, ["ticker", "trade_date"], ["loaded_at", "batch_id"],
                            values=QUOTE_VALUES, tie_break=["_raw_symbol"])
    return latest.select(F.col("ticker").alias("symbol"), "trade_date", *QUOTE_VALUES)


def select_quotes(current: DataFrame, symbols: Sequence[str] | DataFrame, start: str,
                  end: str) -> DataFrame:
    """Closes of chosen symbols over the half-open range ``start <= date < end``.

    ``symbols`` is a list of symbols or a one-column DataFrame of them (a
    semi join, for lists too long to inline). The value column is the raw
    close, named ``adj_close`` for the panel layout.
    """
    in_range = current.where((F.col("trade_date") >= F.lit(start).cast("date"))
                             & (F.col("trade_date") < F.lit(end).cast("date")))
    if isinstance(symbols, DataFrame):
        wanted = symbols.select(symbols.columns[0]).withColumnRenamed(symbols.columns[0], "symbol")
        in_range = in_range.join(wanted, "symbol", "left_semi")
    else:
        in_range = in_range.where(F.col("symbol").isin(list(symbols)))
    return in_range.select(F.col("trade_date").alias("date"), F.col("symbol").alias("ticker"),
                           F.col("close").alias("adj_close"))


def restatements(quotes: DataFrame, listings: DataFrame) -> DataFrame:
    """Ticker-days delivered in two or more batches, with first and current close.

    First is the row with the earliest ``loaded_at`` (ties to the smaller
    ``batch_id``), current the latest (ties to the larger). One aggregate per
    ticker-day; ``min_by``/``max_by`` combine map-side.
    """
    norm = normalized_quotes(quotes, listings)
    order = F.struct("loaded_at", "batch_id", "symbol")
    per_day = norm.groupBy("ticker", "trade_date").agg(
        F.count_distinct("batch_id").alias("n_batches"),
        F.min_by("adj_close", order).alias("first_adj_close"),
        F.max_by("adj_close", order).alias("current_adj_close"))
    return per_day.where(F.col("n_batches") >= 2).select(
        "ticker", "trade_date", "n_batches", "first_adj_close", "current_adj_close")
