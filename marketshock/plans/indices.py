"""The wide daily index table: series extraction, long form and reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketshock.sources.quotes import MARKET_TICKER

#: Index columns of the wide table, as written.
INDEX_COLUMNS = ("GIX", "GVX", "GTX", "HWX", "OLDX")


def index_series(index_closes: DataFrame, name: str) -> DataFrame:
    """``date, value`` of one index column in date order, nulls kept.

    Fails before any job runs when ``name`` is not a column of the table.
    """
    if name not in index_closes.columns or name == "trade_date":
        raise KeyError(f"index column {name!r} not in {index_closes.columns}")
    return (index_closes.select(F.col("trade_date").alias("date"),
                                F.col(f"`{name}`").cast("double").alias("value"))
            .orderBy("date"))


def unpivot_index_closes(index_closes: DataFrame,
                         columns: Sequence[str] = INDEX_COLUMNS) -> DataFrame:
    """Long rows ``date, ticker, adj_close``, one per date and index, nulls kept."""
    return (index_closes.unpivot("trade_date", list(columns), "ticker", "adj_close")
            .select(F.col("trade_date").alias("date"), "ticker", "adj_close"))


def index_consistency(index_closes: DataFrame, current_quotes: DataFrame,
                      column: str = "GIX", symbol: str = MARKET_TICKER,
                      rel_tol: float = 1e-6) -> DataFrame:
    """Reconcile the wide table's index closes with the vendor feed's index quotes.

    One row: dates present in both, of which mismatching beyond ``rel_tol``,
    and dates present in only one source. A full outer join on the date:
    both sides hold at most one row per calendar day.
    """
    a = (index_closes.where(F.col(column).isNotNull())
         .select(F.col("trade_date").alias("date"), F.col(column).alias("_a")))
    b = (current_quotes.where((F.col("symbol") == symbol) & F.col("close").isNotNull())
         .select(F.col("trade_date").alias("date"), F.col("close").alias("_b")))
    both = a.join(b, "date", "full_outer")
    in_a, in_b = F.col("_a").isNotNull(), F.col("_b").isNotNull()
    mismatch = F.abs(F.col("_a") - F.col("_b")) > rel_tol * F.abs(F.col("_b"))
    return both.agg(F.count_if(in_a & in_b).alias("n_both"),
                    F.count_if(in_a & in_b & mismatch).alias("n_mismatch"),
                    F.count_if(in_a & ~in_b).alias("n_only_index_table"),
                    F.count_if(~in_a & in_b).alias("n_only_quotes"))
