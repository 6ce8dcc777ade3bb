"""Time-series windows over a daily panel (one row per key and day).

A key's window partition holds at most one row per calendar day of its
history, so a window per ticker is bounded by the length of the calendar and
not by the size of the data; the panel grows by adding tickers.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def simple_returns(panel: DataFrame, key: str, day: str, price: str, out: str = "return",
                   fill_forward: bool = True) -> DataFrame:
    """Add the simple return ``p / p_prev - 1`` per key in day order.

    With ``fill_forward`` the price is first carried forward (the latest
    non-null price at or before the row), so prices ``null, 10, null, 11, 0,
    5`` give returns ``null, null, 0, 0.1, -1, null``. The previous row is the
    key's previous row however many days earlier. The return is null on the
    first row, when either price is null, and when the previous price is 0.
    """
    w = Window.partitionBy(key).orderBy(day)
    if fill_forward:
        carried = F.last(F.col(price), ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        with_f = panel.withColumn("_f", carried)
    else:
        with_f = panel.withColumn("_f", F.col(price))
    prev = F.lag(F.col("_f")).over(w)
    with_prev = with_f.withColumn("_f_prev", prev)
    ret = F.when(F.col("_f_prev") != 0, F.col("_f") / F.col("_f_prev") - 1)
    return with_prev.withColumn(out, ret).drop("_f", "_f_prev")


def calendar_sum(value: str, key: str, day: str, lo: int, hi: int) -> Column:
    """Sum of non-null ``value`` over rows of the key dated ``day + lo .. day + hi``.

    Bounds are calendar days and inclusive; a window without a non-null value
    sums to 0.
    """
    w = (Window.partitionBy(key).orderBy(F.unix_date(F.col(day)))
         .rangeBetween(lo, hi))
    return F.coalesce(F.sum(F.col(value)).over(w), F.lit(0.0))


def add_calendar_sums(panel: DataFrame, value: str, key: str, day: str,
                      windows: Mapping[str, tuple[int, int]]) -> DataFrame:
    """Add one calendar-day window sum per entry of ``windows`` (name -> (lo, hi)).

    All windows share the partitioning and ordering, so Spark evaluates them
    in one window operator after a single sort.
    """
    return panel.withColumns({name: calendar_sum(value, key, day, lo, hi)
                              for name, (lo, hi) in windows.items()})
