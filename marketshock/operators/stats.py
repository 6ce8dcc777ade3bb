"""Distribution statistics as Spark aggregates: quantiles, box plots, histograms, densities.

Exact quantiles are computed without gathering any group's values in one
task. Spark's ``percentile`` aggregate keeps the distinct values of a group in
one buffer, which fails when one group (a ticker with a third of all events)
dwarfs the rest. Here equal values are counted first, so a value that repeats
millions of times is one row. The counted values are range-partitioned by
``(group, value)``, so a large group spreads over many tasks; per-partition
sums (a table of groups x partitions) give each value its ranks within its
group, and one aggregate picks the values at the ranks that a quantile needs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from marketshock.operators.broadcast import broadcast_if_small
from marketshock.session import materialize


def _clean_values(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    v = F.col(value)
    cond = v.isNotNull() & ~F.isnan(v)
    for g in groups:
        cond = cond & F.col(g).isNotNull()
    return df.where(cond).select(*groups, v.cast("double").alias("_v"))


def counted_values(df: DataFrame, groups: Sequence[str], value: str) -> tuple[DataFrame, DataFrame]:
    """Distinct values with their count and the 0-based rank of their first copy, and the group sizes.

    Returns ``(counted, sizes)``: ``counted`` has ``*groups, _v, _n, _rank``;
    ``sizes`` has ``*groups, n``. Null and NaN values, and rows with a null
    group, are left out. The partitioned counts are checkpointed to the
    session's checkpoint folder so that sums and ranks come from one and the
    same partitioning.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = _clean_values(df, groups, value).groupBy(*groups, "_v").agg(F.count("*").alias("_n"))
    spread = materialize(counts.repartitionByRange(parts, *groups, "_v").withColumn("_pid", F.spark_partition_id()))
    per_part = spread.groupBy(*groups, "_pid").agg(F.sum("_n").alias("_c"))

    def sum_before(column: str, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    # One row per group and partition: broadcast when that is small.
    offsets = broadcast_if_small(per_part.select(
        *groups, "_pid", sum_before("_c", Window.partitionBy(*groups).orderBy("_pid")).alias("_offset")))
    inside = sum_before("_n", Window.partitionBy(*groups, "_pid").orderBy("_v"))
    counted = (spread.withColumn("_inside", inside).join(offsets, [*groups, "_pid"])
               .select(*groups, "_v", "_n", (F.col("_offset") + F.col("_inside")).alias("_rank")))
    return counted, per_part.groupBy(*groups).agg(F.sum("_c").alias("n"))


def _quantiles(counted: DataFrame, sizes: DataFrame, groups: Sequence[str],
               probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    places = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]

    def at(rank: Column) -> Column:
        """The group's value of that rank."""
        return F.max(F.when((F.col("_rank") <= rank) & (rank < F.col("_rank") + F.col("_n")), F.col("_v")))

    picked = (counted.join(broadcast_if_small(sizes), groups).groupBy(*groups, "n")
              .agg(*[at(F.floor(x)).alias(f"_lo{i}") for i, x in enumerate(places)],
                   *[at(F.ceil(x)).alias(f"_hi{i}") for i, x in enumerate(places)]))
    return picked.select(*groups, "n", *[
        (F.col(f"_lo{i}") + (x - F.floor(x)) * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(name)
        for i, (x, name) in enumerate(zip(places, names))])


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str,
                    probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Exact quantiles per group, interpolated linearly at position ``p * (n - 1)``.

    Returns ``*groups, n, *names``. Values 1, 2, 4, 10 give 1.75, 3 and 5.5
    for p = 0.25, 0.5, 0.75. Groups without values have no row.
    """
    if not groups:
        # One group holding every row: a constant key keeps every join keyed.
        return exact_quantiles(df.withColumn("_all", F.lit(1)), ["_all"], value, probs, names).drop("_all")
    return _quantiles(*counted_values(df, groups, value), groups, probs, names)


BOX_COLUMNS = ["n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers"]


def box_stats(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Box-plot statistics per group over non-null values.

    Quartiles interpolate at ``p * (n - 1)``; with ``iqr = q3 - q1`` the lower
    whisker is the smallest value at or above ``q1 - 1.5 iqr``, the upper the
    largest at or below ``q3 + 1.5 iqr``, and ``n_outliers`` counts the values
    beyond the whiskers.
    """
    if not groups:
        return box_stats(df.withColumn("_all", F.lit(1)), ["_all"], value).drop("_all")
    counted, sizes = counted_values(df, groups, value)
    quart = _quantiles(counted, sizes, groups, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    # One row per group; broadcast when small so no group's values meet in one task.
    fences = broadcast_if_small(quart.select("*", (F.col("q1") - reach).alias("_lo_fence"),
                                             (F.col("q3") + reach).alias("_hi_fence")))
    inside = F.col("_v").between(F.col("_lo_fence"), F.col("_hi_fence"))
    return (counted.join(fences, groups).groupBy(*groups, "n", "q1", "median", "q3")
            .agg(F.min(F.when(inside, F.col("_v"))).alias("whisker_lo"),
                 F.max(F.when(inside, F.col("_v"))).alias("whisker_hi"),
                 F.sum(F.when(inside, 0).otherwise(F.col("_n"))).alias("n_outliers"))
            .select(*groups, *BOX_COLUMNS))


def describe(df: DataFrame, value: str) -> DataFrame:
    """Count, mean, sample standard deviation, min, quartiles and max of one column.

    One row; with no values the count is 0 and the rest null.
    """
    v = F.col(value)
    basic = df.where(v.isNotNull() & ~F.isnan(v)).agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"))
    quart = exact_quantiles(df, [], value, [0.25, 0.5, 0.75], ["q25", "q50", "q75"])
    # Both sides are single-row aggregates; a constant key makes the join keyed.
    one = F.lit(1).alias("_one")
    out = basic.select("*", one).join(quart.drop("n").select("*", one), "_one", "left")
    return out.select("count", "mean", "std", "min", "q25", "q50", "q75", "max")


def value_range(df: DataFrame, value: str) -> tuple[int, float | None, float | None, float | None]:
    """``(n, min, max, sample std)`` of the non-null values; a one-row aggregate."""
    v = F.col(value)
    row = df.where(v.isNotNull() & ~F.isnan(v)).agg(
        F.count(v).alias("n"), F.min(v).alias("lo"), F.max(v).alias("hi"),
        F.stddev_samp(v).alias("s")).first()
    return int(row["n"]), row["lo"], row["hi"], row["s"]


def equal_width_histogram(df: DataFrame, value: str, bins: int = 30) -> DataFrame:
    """Counts in ``bins`` equal-width bins from the minimum to the maximum.

    Bin i covers ``lo + (i-1) w <= x < lo + i w`` and the last bin also holds
    the maximum. Empty bins appear with count 0. All-equal values give one
    bin; no values give no rows. Columns ``bin, bin_lo, bin_hi, n``.
    """
    spark = df.sparkSession
    n, lo, hi, _ = value_range(df, value)
    v = F.col(value)
    vals = df.where(v.isNotNull() & ~F.isnan(v))
    if n == 0:
        return spark.createDataFrame([], "bin int, bin_lo double, bin_hi double, n bigint")
    if lo == hi:
        return vals.agg(F.lit(1).alias("bin"), F.lit(lo).alias("bin_lo"),
                        F.lit(hi).alias("bin_hi"), F.count(F.lit(1)).alias("n"))
    w = (hi - lo) / bins
    guess = F.least(F.greatest(F.floor((v - F.lit(lo)) / F.lit(w)).cast("int") + 1, F.lit(1)),
                    F.lit(bins))
    # The division can round a value lying on an edge into the neighbouring bin;
    # comparing with the edges lo + i * w themselves settles it.
    b = (F.when(v < F.lit(lo) + (guess - 1) * F.lit(w), guess - 1)
         .when((guess < bins) & (v >= F.lit(lo) + guess * F.lit(w)), guess + 1)
         .otherwise(guess))
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    edges = grid.select("bin",
                        (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("bin_lo"),
                        F.when(F.col("bin") == bins, F.lit(hi))
                        .otherwise(F.lit(lo) + F.col("bin") * F.lit(w)).alias("bin_hi"))
    return (edges.join(counts, "bin", "left")
            .select("bin", "bin_lo", "bin_hi", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def gaussian_density(df: DataFrame, value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid from the minimum to the maximum.

    Bandwidth by Scott's rule, ``h = s * n^(-1/5)``. The density at each grid
    point is computed by one aggregate with a sum per grid point, so every
    task adds its values' kernel contributions map-side and no value is paired
    with grid points in a join. No rows when n < 2 or the values are constant.
    """
    spark = df.sparkSession
    n, lo, hi, s = value_range(df, value)
    if n < 2 or not s:
        return spark.createDataFrame([], "point int, x double, density double")
    h = s * n ** (-1.0 / 5.0)
    step = (hi - lo) / (points - 1)
    grid = [lo + k * step for k in range(points)]
    v = F.col(value)
    vals = df.where(v.isNotNull() & ~F.isnan(v))
    norm = 1.0 / (n * h * math.sqrt(2.0 * math.pi))
    sums = vals.agg(*[
        F.sum(F.exp(-F.pow((F.lit(g) - v) / F.lit(h), 2) / 2.0)).alias(f"d{k}")
        for k, g in enumerate(grid)])
    stack = ", ".join(f"{k}, CAST({grid[k]!r} AS DOUBLE), d{k}" for k in range(points))
    return sums.selectExpr(f"stack({points}, {stack}) AS (point, x, _s)").select(
        F.col("point").cast("int"), "x", (F.col("_s") * F.lit(norm)).alias("density"))


def null_profile(df: DataFrame, columns: Sequence[str] | None = None,
                 missing_tokens: Sequence[str] = (), nan_is_missing: bool = False,
                 total_name: str = "_total") -> DataFrame:
    """Missing values per column and in total (one aggregate pass).

    A value is missing when it is null, when it is text equal to one of
    ``missing_tokens``, or (with ``nan_is_missing``) a floating-point NaN.
    """
    columns = list(columns or df.columns)
    types = dict(df.dtypes)
    exprs = []
    for c in columns:
        cond = F.col(c).isNull()
        if types[c] == "string" and missing_tokens:
            cond = cond | F.col(c).isin(*missing_tokens)
        if nan_is_missing and types[c] in ("double", "float"):
            cond = cond | F.isnan(F.col(c))
        exprs.append(F.count_if(cond).alias(c))
    counts = df.agg(*exprs)
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = counts.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, n_missing)")
    total = counts.select(F.lit(total_name).alias("column_name"),
                          sum((F.col(f"`{c}`") for c in columns), F.lit(0)).alias("n_missing"))
    return long.unionByName(total).select("column_name", F.col("n_missing").cast("long"))


def step_funnel(df: DataFrame, steps: Sequence[tuple[str, object]]) -> DataFrame:
    """Rows left after each successive filter, from one aggregate pass.

    ``steps`` is an ordered list of ``(name, predicate column)``; row 0 is the
    input. Columns ``step_no, step, rows_left, rows_dropped``.
    """
    exprs = [F.count(F.lit(1)).alias("s0")]
    cond = F.lit(True)
    for i, (_, pred) in enumerate(steps, start=1):
        cond = cond & F.coalesce(pred, F.lit(False))
        exprs.append(F.count_if(cond).alias(f"s{i}"))
    counts = df.agg(*exprs)
    names = ["input"] + [name for name, _ in steps]
    pairs = ", ".join(f"{i}, '{nm}', s{i}" for i, nm in enumerate(names))
    long = counts.selectExpr(f"stack({len(names)}, {pairs}) AS (step_no, step, rows_left)")
    w = Window.orderBy("step_no")
    return long.select(F.col("step_no").cast("int"), "step",
                       F.col("rows_left").cast("long"),
                       F.coalesce(F.lag("rows_left").over(w) - F.col("rows_left"), F.lit(0))
                       .cast("long").alias("rows_dropped"))
