"""Single-ticker quote files, read as raw text lines.

A file ``<SYMBOL>_daily.csv`` starts with three preamble lines (``Price,Adj
Close``, ``Ticker,<SYMBOL>``, ``Date,``) followed by ``yyyy-MM-dd,<adj close>``
lines. The lines arrive as rows ``(file_name, line_no, line)``, so any number
of files is parsed by one distributed scan; nothing is read file by file on
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketshock.functions.dates import parse_iso_date
from marketshock.functions.text import strip_space

#: Number of preamble lines at the top of each quote file.
PREAMBLE_LINES = 3

#: Values that count as numbers; ``NaN``, ``Infinity`` or ``12d`` do not.
DECIMAL_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

#: Suffix of quote file names after the ticker.
FILE_SUFFIX = "_daily.csv"


def ticker_from_file_name(c):
    """Ticker encoded in a file name: the text before ``_daily.csv``."""
    name = F.regexp_extract(c, r"([^/]*)$", 1)
    return F.regexp_replace(name, r"_daily\.csv$", "")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse every line and tag it with a status.

    Status is ``preamble`` for the first three lines, ``empty`` for lines that
    are blank after trimming, ``malformed`` when the part before the first comma
    is not a ``yyyy-MM-dd`` date or the value is not a decimal number, and ``ok``
    otherwise. An empty value or ``null`` gives a null price.
    """
    text = strip_space(F.col("line"))
    comma = F.instr(text, ",")
    left = F.when(comma > 0, F.expr("substring(_text, 1, _comma - 1)")).otherwise(F.col("_text"))
    right = F.when(comma > 0, F.expr("substring(_text, _comma + 1)")).otherwise(F.lit(""))
    staged = (lines.withColumn("_text", text).withColumn("_comma", comma)
              .withColumn("_left", left).withColumn("_right", strip_space(right)))
    value_missing = (F.col("_right") == "") | (F.col("_right") == "null")
    value = F.when(F.col("_right").rlike(DECIMAL_NUMBER), F.col("_right").try_cast("double"))
    date = parse_iso_date(F.col("_left"))
    status = (F.when(F.col("line_no") <= PREAMBLE_LINES, "preamble")
              .when(F.col("_text") == "", "empty")
              .when(date.isNull(), "malformed")
              .when(~value_missing & value.isNull(), "malformed")
              .otherwise("ok"))
    return (staged.select(
        F.col("file_name"), F.col("line_no"), F.col("line"),
        ticker_from_file_name(F.col("file_name")).alias("ticker"),
        date.alias("date"),
        value.alias("adj_close"),
        status.alias("status")))


def parse_quote_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed daily closes and the quarantined lines of raw quote files.

    Returns ``(prices, rejected)``. ``prices`` has one row per ticker and date
    (``ticker, date, adj_close``); when a file repeats a date, the first line
    with a value counts. ``rejected`` lists the
    malformed lines with ``file_name, line_no, line``.
    """
    tagged = classify_lines(lines)
    good = tagged.where(F.col("status") == "ok")
    first = F.min(F.struct(F.isnull("adj_close").alias("missing"), "line_no", "adj_close"))
    prices = good.groupBy("ticker", "date").agg(first.getField("adj_close").alias("adj_close"))
    rejected = (tagged.where(F.col("status") == "malformed")
                .select("file_name", "line_no", "line"))
    return prices.select("ticker", "date", "adj_close"), rejected


def skipped_lines(lines: DataFrame) -> DataFrame:
    """Non-preamble lines that yield no price: blank or malformed, with the reason."""
    tagged = classify_lines(lines)
    return (tagged.where(F.col("status").isin("empty", "malformed"))
            .select("file_name", "line_no", "line", F.col("status").alias("reason")))


def read_quote_files(spark: SparkSession, path: str) -> DataFrame:
    """Read quote files from storage as ``(file_name, line_no, line)`` rows.

    Line numbers need the position of a line inside its file, which the
    line-by-line ``text`` source does not expose, so each file is read whole
    (one ticker's daily history, a few hundred kilobytes) and split into
    numbered lines on the executors.
    """
    raw = (spark.read.option("wholetext", "true").text(path)
           .select(F.col("_metadata.file_name").alias("file_name"),
                   F.split(F.col("value"), "\n").alias("_parts")))
    exploded = raw.select("file_name", F.size("_parts").alias("_n"),
                          F.posexplode("_parts").alias("_pos", "line"))
    # A final newline leaves one empty trailing element, which is not a line.
    trailing = (F.col("_pos") == F.col("_n") - 1) & (F.col("line") == "")
    return (exploded.where(~trailing)
            .select("file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "line"))
