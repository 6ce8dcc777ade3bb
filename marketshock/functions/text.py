"""Column expressions that clean the analysts' free text and the vendors' symbols.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text tokens that count as a missing value in raw tables.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null", "None")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and carriage returns included.

    ``F.trim`` removes only the space character, which leaves ``"\\r"`` of
    Windows line endings in place.
    """
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def clean_symbol(c: Column | str) -> Column:
    """Vendor symbol as a ticker: white space stripped and upper-cased."""
    return F.upper(strip_space(c))


def upper_ticker(c: Column | str) -> Column:
    """Upper-case a typed ticker without trimming it; null stays null."""
    return F.upper(_col(c).cast("string"))


def normalize_text(c: Column | str, lower: bool = False) -> Column:
    """Strip white space and optionally lower-case; null stays null."""
    out = strip_space(c)
    return F.lower(out) if lower else out


def category_text(c: Column | str, lower: bool = False) -> Column:
    """Category value for encoding: null becomes the level ``'nan'``, then cleaned."""
    return normalize_text(F.coalesce(_col(c).cast("string"), F.lit("nan")), lower=lower)


def nan_to_null(c: Column | str) -> Column:
    """Turn a floating-point NaN into SQL null."""
    col = _col(c)
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def clean_flag(c: Column | str) -> Column:
    """0/1 flag typed by analysts as ``1``, ``0``, ``1.0``, blank or null.

    Blank and null give 0. Any other text stops the job with an error naming
    the value, since guessing would silently mislabel events.
    """
    v = strip_space(c)
    return (F.when(v.isNull() | (v == ""), F.lit(0).cast("long"))
            .when(v.isin("1", "1.0"), F.lit(1).cast("long"))
            .when(v == "0", F.lit(0).cast("long"))
            .otherwise(F.raise_error(F.concat(F.lit("flag value outside blank, 0, 1, 1.0: "),
                                              v)).cast("long")))


def contains_flag(c: Column | str) -> Column:
    """True when the flag text contains the character ``1`` anywhere; null is false."""
    return F.coalesce(_col(c).contains("1"), F.lit(False))


#: Codes of the impact labels, from least to most impact.
LABEL_CODES = {"low": 0, "medium": 1, "high": 2}


def label_code(c: Column | str) -> Column:
    """Numeric code of a cleaned impact label; any other value gives null."""
    col = _col(c)
    out = F.lit(None).cast("long")
    for label, code in reversed(list(LABEL_CODES.items())):
        out = F.when(col == label, F.lit(code).cast("long")).otherwise(out)
    return out
