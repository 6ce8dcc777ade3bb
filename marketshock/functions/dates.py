"""Parsing of the hand-typed and vendor date formats.

Dates are matched with explicit regular expressions and validated by
``try_to_date`` on a rebuilt ISO string, so an impossible calendar date such
as ``31.02.19`` becomes null instead of rolling over. Two-digit years use a
fixed pivot: ``00``..``68`` are 20xx and ``69``..``99`` are 19xx (the POSIX
``%y`` rule), not Spark's ``yy`` rule which maps every two-digit year to 20xx.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketshock.functions.text import strip_space

#: First two-digit year read as 19xx.
CENTURY_PIVOT = 69

#: English three-letter month abbreviations, January first.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

_DAY_FIRST = r"^(\d{1,2})\.(\d{1,2})\.(\d{2}|\d{4})$"
_ISO = r"^(\d{4})-(\d{2})-(\d{2})$"
_DAY_MON_YY = r"^(\d{1,2}) (" + "|".join(MONTH_ABBREVIATIONS) + r") (\d{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def expand_year(year_text: Column, pivot: int = CENTURY_PIVOT) -> Column:
    """Four-digit year from two- or four-digit text, using the century pivot."""
    y = year_text.cast("int")
    return (F.when(F.length(year_text) == 4, y)
            .when(y < pivot, y + 2000)
            .otherwise(y + 1900))


def make_date_or_null(year: Column, month: Column, day: Column) -> Column:
    """Date from parts, null when the parts name no real day."""
    iso = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.try_to_date(iso, "yyyy-MM-dd")


def parse_iso_date(c: Column | str) -> Column:
    """Strict ``yyyy-MM-dd`` (no padding, no time); anything else is null."""
    col = _col(c)
    ok = col.rlike(_ISO)
    return F.when(ok, make_date_or_null(F.regexp_extract(col, _ISO, 1).cast("int"),
                                        F.regexp_extract(col, _ISO, 2).cast("int"),
                                        F.regexp_extract(col, _ISO, 3).cast("int")))


def parse_dayfirst_date(c: Column | str, pivot: int = CENTURY_PIVOT) -> Column:
    """Analyst date: trimmed, then ``d.M.yy``, ``d.M.yyyy`` or ``yyyy-MM-dd``.

    ``25.10.11`` is 2011-10-25. Impossible dates, other text, empty and null
    give null.
    """
    v = strip_space(c)
    day_first = make_date_or_null(expand_year(F.regexp_extract(v, _DAY_FIRST, 3), pivot),
                                  F.regexp_extract(v, _DAY_FIRST, 2).cast("int"),
                                  F.regexp_extract(v, _DAY_FIRST, 1).cast("int"))
    return (F.when(v.rlike(_DAY_FIRST), day_first)
            .otherwise(parse_iso_date(v)))


def parse_day_month_year(c: Column | str, pivot: int = CENTURY_PIVOT) -> Column:
    """Release date ``d Mon yy`` with an English month, such as ``05 Mar 98``.

    Ordinals (``17th Sep 13``), month-year text (``Mar 2019``), ``TBA`` and
    null are unparsed and give null.
    """
    col = _col(c)
    month_text = F.regexp_extract(col, _DAY_MON_YY, 2)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), month_text)
    parsed = make_date_or_null(expand_year(F.regexp_extract(col, _DAY_MON_YY, 3), pivot),
                               month.cast("int"),
                               F.regexp_extract(col, _DAY_MON_YY, 1).cast("int"))
    return F.when(col.rlike(_DAY_MON_YY), parsed)


def release_year(c: Column | str, pivot: int = CENTURY_PIVOT) -> Column:
    """Year of a ``d Mon yy`` release date, null when unparsed."""
    return F.year(parse_day_month_year(c, pivot))
