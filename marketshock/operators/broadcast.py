"""Broadcast a derived table only after its size has been checked.

Spark broadcasts a join side on its own when its *estimated* size is under
``spark.sql.autoBroadcastJoinThreshold``. A table derived by an aggregate (one
row per ticker, say) carries the size estimate of its input, so the planner
picks a shuffle join; adaptive execution switches to a broadcast only after
both sides have already been shuffled, and the large side's shuffle, keyed by
a possibly hot key, is wasted. Counting the small side first settles the
question before the plan is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest row count broadcast by default. Lookup rows of a few short columns
#: take about 50 bytes, so the default keeps a broadcast under about 50 MB.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000

#: Session setting that overrides the default row limit (0 turns these
#: broadcasts off, leaving every such join to the shuffle path).
MAX_ROWS_CONF = "marketshock.broadcast.maxRows"


def max_broadcast_rows(df: DataFrame) -> int:
    """The row limit in force: the session setting, else the default."""
    value = df.sparkSession.conf.get(MAX_ROWS_CONF, None)
    return int(value) if value not in (None, "") else DEFAULT_MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``df`` with a broadcast hint when it holds at most ``max_rows`` rows.

    ``max_rows`` defaults to ``max_broadcast_rows``. Beyond the limit ``df`` is
    returned unchanged, and the join falls back to a shuffle join, where
    adaptive execution splits skewed keys. Only the first ``max_rows + 1``
    rows are counted.
    """
    if max_rows is None:
        max_rows = max_broadcast_rows(df)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
