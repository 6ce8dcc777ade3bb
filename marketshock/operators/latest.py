"""Latest-record-wins de-duplication, the merge rule of every upsert in the study.

Vendors re-deliver quote batches with restated values and analysts re-record
events with new content. The current value of a key is the record with the
greatest ordering tuple (for example ``loaded_at`` then ``batch_id``).

This is an aggregate, not a window: Spark combines records map-side
(partial aggregation) before the shuffle, so repeated deliveries shrink before
they cross the network, and no key's history has to be sorted in one task.
The result is independent of the order in which records arrive, and merging
the same records twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                   values: Sequence[str] | None = None,
                   tie_break: Sequence[str] = ()) -> DataFrame:
    """One row per key: the values of the row with the greatest ``order_by`` tuple.

    ``tie_break`` columns extend the ordering so that the winner is fully
    determined even when two different rows share the ordering tuple. Columns
    in ``values`` default to every column that is not a key.
    """
    keys = list(keys)
    order = list(order_by) + [c for c in tie_break if c not in order_by]
    if values is None:
        values = [c for c in df.columns if c not in keys]
    # max() of one struct that leads with the ordering columns picks the latest
    # record in a single comparison chain; the trailing value fields make the
    # winner deterministic even among records tied on the whole ordering.
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    fields += [F.col(c).alias(f"_v{i}") for i, c in enumerate(values)]
    out = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_winner"))
    return out.select(*keys, *[F.col("_winner")[f"_v{i}"].alias(c) for i, c in enumerate(values)])


def merge_latest(current: DataFrame, incoming: DataFrame, keys: Sequence[str],
                 order_by: Sequence[str], tie_break: Sequence[str] = ()) -> DataFrame:
    """Upsert ``incoming`` into ``current`` by key, the latest record winning.

    Both inputs share one schema. Replaying records already merged leaves the
    result unchanged, and the merge is commutative, so batches may arrive in
    any order.
    """
    both = current.unionByName(incoming)
    return latest_per_key(both, keys, order_by, tie_break=tie_break).select(*current.columns)
