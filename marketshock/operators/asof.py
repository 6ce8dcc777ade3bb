"""Backward as-of join on calendar days.

Each left row (an event) takes the right row (a trading day of a price panel)
of the same key with the latest day on or before its own day, however old.

Spark has no as-of join in the DataFrame API. The usual composition, a union of
both sides followed by ``last(..., ignorenulls)`` over a window per key, sorts
every event of a key in one task: a ticker holding a third of all events would
then sit in a single task. This module turns the as-of join into equi-joins
instead:

1. Each left row gets a lookup day: its own day when it lies inside the key's
   span, the key's last day when it lies after it, and no day when it lies
   before the first right row.
2. The right side becomes a *calendar*: for each lookup day, the latest right row
   of the key. One right row per key and day is required (a de-duplicated price
   panel has this), so the calendar of a key holds at most one row per day of the
   key's span, whatever the number of events. Only the distinct lookup days travel to
   the right rows, and only their matches travel back; the rest of a long panel stays.
3. A plain equi-join on ``(key, lookup day)`` finishes the match. Left rows after
   a key's last day would all meet on that one day, and rows without a match on
   none; a hash of the row deals them out, and the last day's right row is
   repeated for each deal.

The span table (one row per key) is counted and broadcast when it is small,
so the left side is shuffled once, on ``(key, lookup day, deal)``, and never on the
key alone, where a hot key would land in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketshock.operators.broadcast import broadcast_if_small


#: Tasks that share the left rows of a key which lie outside the key's span.
SPREAD = 32


def day_calendar(right: DataFrame, key: str, day: str, payload: Sequence[str],
                 matched_day: str, wanted: DataFrame | None = None) -> DataFrame:
    """Map every day of a key's span, or only the ``wanted`` ones, to its as-of row.

    Returns ``key, _lookup_day, _deal, matched_day, *payload``. The last right row
    of a key covers only its own day, once for each deal; later days are clamped on
    the left side. All other rows are in deal 0. ``wanted`` holds distinct rows
    ``key, _lookup_day, _deal`` without nulls.
    """
    right = right.where(F.col(key).isNotNull() & F.col(day).isNotNull())
    if wanted is not None:
        # A right row comes before the wanted days of its own date, so they find it as the latest.
        # Wanted days are dealt out by key alone, so right rows that lie together by key stay where they are.
        upto = Window.partitionBy(key).orderBy("_lookup_day", F.col("_day").isNull())

        def latest(column: str) -> Column:
            # The struct keeps a null of the latest right row; one for each column lets Spark leave out unused ones.
            value = F.when(F.col("_day").isNotNull(), F.struct(F.col(column).alias("value")))
            return F.last(value, ignorenulls=True).over(upto)["value"].alias(column)

        return (right.select(key, F.col(day).alias("_lookup_day"), F.col(day).alias("_day"), *payload)
                .unionByName(wanted.repartition(key), allowMissingColumns=True)
                .select(key, "_deal", "_lookup_day", "_day", *[latest(c) for c in payload],
                        F.last("_day", ignorenulls=True).over(upto).alias(matched_day))
                .where(F.col("_day").isNull()).drop("_day"))
    w = Window.partitionBy(key).orderBy(day)
    nxt = F.lead(F.col(day)).over(w)
    covered_to = F.coalesce(F.date_sub(nxt, 1), F.col(day))
    return (right.select(key, day, *payload, covered_to.alias("_covered_to"),
                         F.when(nxt.isNull(), SPREAD - 1).otherwise(0).alias("_last_deal"))
            .withColumn("_deal", F.explode(F.sequence(F.lit(0), F.col("_last_deal"))))
            .select(F.col(key), "_deal",
                    F.explode(F.sequence(F.col(day), F.col("_covered_to"))).alias("_lookup_day"),
                    F.col(day).alias(matched_day),
                    *[F.col(c) for c in payload]))


def key_spans(right: DataFrame, key: str, day: str) -> DataFrame:
    """First and last day of each key on the right side (one row per key)."""
    return (right.where(F.col(key).isNotNull() & F.col(day).isNotNull())
            .groupBy(key).agg(F.min(day).alias("_first_day"), F.max(day).alias("_last_day")))


def asof_join_days(left: DataFrame, right: DataFrame, key: str, left_day: str, right_day: str,
                   payload: Sequence[str], matched_day: str,
                   spans: DataFrame | None = None,
                   max_broadcast_keys: int | None = None) -> DataFrame:
    """Left join each left row to the latest right row of its key on or before its day.

    Adds ``matched_day`` (the right row's day) and the ``payload`` columns of
    the right row, all null when the key or day is null or no right row
    qualifies. Left rows are never dropped or repeated. ``spans`` (from
    ``key_spans``) may be given when a cheaper source with the same keys and
    days exists, so the right side is not computed twice. Spans of up to
    ``max_broadcast_keys`` keys (default: the session's broadcast row limit)
    are broadcast.
    """
    if spans is None:
        spans = key_spans(right, key, right_day)
    spans = broadcast_if_small(spans, max_broadcast_keys)
    d = F.col(left_day)
    lookup = F.when(d >= F.col("_first_day"), F.least(d, F.col("_last_day")))
    within = d.between(F.col("_first_day"), F.col("_last_day"))
    deal = F.when(within, 0).otherwise(F.pmod(F.xxhash64(*left.columns), F.lit(SPREAD)).cast("int"))
    with_lookup = (left.join(spans, on=key, how="left")
                   .withColumn("_lookup_day", lookup).withColumn("_deal", deal)
                   .drop("_first_day", "_last_day"))
    match = [key, "_lookup_day", "_deal"]
    wanted = with_lookup.where(F.col("_lookup_day").isNotNull()).select(*match).distinct()
    calendar = day_calendar(right, key, right_day, payload, matched_day, wanted)
    joined = with_lookup.join(calendar, on=match, how="left")
    return joined.drop("_lookup_day", "_deal")
