"""Wide quote files with a two-level header: one column per (field, ticker) pair.

Multi-ticker downloads arrive as delimited text whose first two lines name the
field and the ticker of every column, followed by a line naming the date
column, then one line per date::

    Price,Adj Close,Adj Close,Close,Close
    Ticker,AAA,BBB,AAA,BBB
    Date,,,,
    2024-01-02,10.5,20.1,10.6,20.2

The line naming the date column may be absent. Files differ in their tickers and in
the order of their columns, so every value is matched to the header of its own file.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketshock.functions.dates import parse_iso_date

#: First-column labels of the three header lines.
FIELD_LABEL, TICKER_LABEL, DATE_LABEL = "Price", "Ticker", "Date"


def _lines(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """Cells of every line, with the file they stand in and the label in front."""
    cells = F.split(F.regexp_replace("value", "\\r$", ""), re.escape(sep), -1)
    return (spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), cells.alias("cells"))
            .withColumn("label", F.trim(F.col("cells")[0])))


def _header(lines: DataFrame, field: str) -> DataFrame:
    """``(file, pos, ticker)`` of the columns that hold ``field``."""
    def named(label: str, name: str) -> DataFrame:
        return (lines.where(F.col("label") == label)
                .select("file", F.posexplode("cells").alias("pos", name)).where("pos > 0"))

    fields = named(FIELD_LABEL, "field").where(F.trim("field") == field).select("file", "pos")
    return fields.join(named(TICKER_LABEL, "ticker"), ["file", "pos"]).withColumn("ticker", F.trim("ticker"))


def _values(lines: DataFrame, header: DataFrame) -> DataFrame:
    dated = (lines.where(~F.col("label").isin(FIELD_LABEL, TICKER_LABEL, DATE_LABEL))
             .select("file", parse_iso_date("label").alias("date"), F.posexplode("cells").alias("pos", "cell"))
             .where(F.col("date").isNotNull()))
    return dated.join(header, ["file", "pos"]).select(
        "date", "ticker", F.expr("try_cast(nullif(trim(cell), '') AS DOUBLE)").alias("adj_close"))


def read_wide_quotes(spark: SparkSession, path: str, field: str = "Close", sep: str = ",") -> DataFrame:
    """One ``field`` of all files under ``path`` as long rows: ``date, ticker, adj_close``.

    Empty cells, and values that are not numbers, give no row.
    """
    lines = _lines(spark, path, sep)
    return (_values(lines, _header(lines, field))
            .where(F.col("adj_close").isNotNull() & ~F.isnan("adj_close")))


def read_wide_quote_file(spark: SparkSession, path: str, field: str = "Adj Close",
                         sep: str = ",") -> DataFrame:
    """One ``field`` as ``date`` plus one column per ticker, sorted by name, in date order.

    Fails when the header lines are missing or ``field`` names no column.
    """
    lines = _lines(spark, path, sep)
    if lines.where(F.col("label").isin(FIELD_LABEL, TICKER_LABEL)).select("label").distinct().count() < 2:
        raise ValueError(f"{path}: no '{FIELD_LABEL}' and '{TICKER_LABEL}' header lines")
    header = _header(lines, field)
    tickers = sorted(r.ticker for r in header.select("ticker").distinct().collect())
    if not tickers:
        raise KeyError(f"{path}: no column of field {field!r}")
    return (_values(lines, header).groupBy("date").pivot("ticker", tickers)
            .agg(F.first("adj_close", ignorenulls=True)).orderBy("date"))
