"""Closer benchmarks for event returns than one market model over a ticker's whole history.

Series of a ticker hold one row for each trading day, so the per-ticker tasks below are
bounded by the calendar; more data means more tickers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketshock.session import materialize
from marketshock.sources.quotes import MARKET_TICKER

#: Rows of returns that are a ticker's observations of the market model.
OBSERVED = "`return` IS NOT NULL AND market_return IS NOT NULL"


def _day(column: str) -> Column:
    return F.unix_date(F.col(column))


def prior_models(returns: DataFrame, days: int = 365, gap: int = 6) -> DataFrame:
    """For each panel row, the market model of the ``days`` before it, the last ``gap - 1`` left out.

    Returns ``ticker, date, n_days, alpha, beta, AR_event, CAR_m1_p1``; the abnormal returns
    measure the row's day, and the days around it, against that model. Every regression is the
    difference between two running totals, so its cost does not depend on its length.
    """
    x, y = (F.when(F.expr(OBSERVED), F.col(c)) for c in ("market_return", "return"))
    history = Window.partitionBy("ticker").orderBy(_day("date"))
    earlier = history.rowsBetween(Window.unboundedPreceding, -1)
    until = history.rangeBetween(Window.unboundedPreceding, -gap)
    before = history.rangeBetween(Window.unboundedPreceding, -days - 1)
    around = history.rangeBetween(-1, 1)

    # The last earlier observation with another market return tells whether all those in a range are equal.
    rows = (returns.select("ticker", "date", x.alias("x"), y.alias("y"))
            .withColumn("x_before", F.last("x", ignorenulls=True).over(earlier))
            .withColumn("day_before", F.last(F.when(F.col("x").isNotNull(), _day("date")), ignorenulls=True).over(earlier))
            .withColumn("other_day", F.when(F.col("x") != F.col("x_before"), F.col("day_before"))))
    sums = {"n": F.when(F.col("x").isNotNull(), 1.0), "x": F.col("x"), "y": F.col("y"),
            "xx": F.col("x") * F.col("x"), "xy": F.col("x") * F.col("y")}

    def total(name: str, window) -> Column:
        return F.coalesce(F.sum(sums[name]).over(window), F.lit(0.0))

    rows = rows.select(
        "ticker", "date", "x", "y", F.last("x", ignorenulls=True).over(until).alias("c"),
        F.last("other_day", ignorenulls=True).over(until).alias("other_day"),
        *[(total(name, until) - total(name, before)).alias(f"s_{name}") for name in sums],
        *[total(name, around).alias(f"a_{name}") for name in ("n", "x", "y")])
    n, sx, sy = F.col("s_n"), F.col("s_x"), F.col("s_y")
    slope = (n * F.col("s_xy") - sx * sy) / F.nullif(n * F.col("s_xx") - sx * sx, F.lit(0.0))
    constant = F.col("other_day").isNull() | (F.col("other_day") < _day("date") - days)
    least_norm = sy / n / (1 + F.col("c") * F.col("c"))
    beta = F.when(n > 0, F.when(constant, F.col("c") * least_norm).otherwise(slope))
    rows = rows.withColumn("beta", beta).withColumn(
        "alpha", F.when(n > 0, F.when(constant, least_norm).otherwise((sy - F.col("beta") * sx) / n)))
    fitted = F.col("a_y") - F.col("alpha") * F.col("a_n") - F.col("beta") * F.col("a_x")
    return rows.select("ticker", "date", n.cast("long").alias("n_days"), "alpha", "beta",
                       (F.col("y") - (F.col("alpha") + F.col("beta") * F.col("x"))).alias("AR_event"),
                       F.coalesce(fitted, F.lit(0.0)).alias("CAR_m1_p1"))


def prior_model_car(aligned: DataFrame, returns: DataFrame, days: int = 365) -> DataFrame:
    """Abnormal returns of events against the market model of the time before them."""
    models = prior_models(returns, days).withColumnRenamed("date", "trading_date")
    return (aligned.where(F.col("trading_date").isNotNull()).select("event_id", "ticker", "trading_date")
            .join(models, ["ticker", "trading_date"])
            .select("event_id", "ticker", "trading_date", "n_days", "alpha", "beta", "AR_event", "CAR_m1_p1"))


#: Tickers of a block, and how many of them are compared with another block in one step.
TICKERS_IN_BLOCK, TICKERS_AT_ONCE = 2048, 256


def peers(returns: DataFrame, k: int = 5, common_days: int = 250, market: str = MARKET_TICKER) -> DataFrame:
    """The ``k`` tickers whose returns correlate most with each ticker's: ``(ticker, rank, peer, correlation)``.

    A pair needs ``common_days`` dates with both returns, which must vary over them. Ties go to the
    smaller ticker. Two blocks of tickers meet in one task, once for both directions, as products of matrices;
    a block that meets itself is sent there once.
    """
    series = materialize(returns.where("return is not null and ticker is not null").groupBy("ticker").agg(
        F.collect_list(_day("date")).alias("days"), F.collect_list("return").alias("values")))
    blocks = -(-series.count() // TICKERS_IN_BLOCK) or 1
    own = F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int")
    left = series.withColumn("one", own).withColumn("other", F.explode(F.sequence("one", F.lit(blocks - 1))))
    right = series.withColumn("other", own).withColumn("one", F.explode(F.sequence(F.lit(0), "other"))).where("one < other")

    def matrix(table: pa.Table, dates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values, known = np.zeros((table.num_rows, len(dates))), np.zeros((table.num_rows, len(dates)))
        for i, (days, returns_) in enumerate(zip(table["days"], table["values"])):
            at, found = np.searchsorted(dates, np.array(days.values)), np.array(returns_.values)
            values[i, at], known[i, at] = found - found.mean(), 1.0
        return values, known

    def correlations(one: pa.Table, other: pa.Table) -> np.ndarray:
        """One row for each ticker of ``one``; minus infinity where a pair has too little in common."""
        dates = np.array(pc.unique(pa.chunked_array([c.flatten() for t in (one, other) for c in t["days"].chunks])))
        dates.sort()
        b, in_b = matrix(other, dates)
        out = np.empty((one.num_rows, other.num_rows))
        for start in range(0, one.num_rows, TICKERS_AT_ONCE):
            a, in_a = matrix(one.slice(start, TICKERS_AT_ONCE), dates)
            n = in_a @ in_b.T
            sa, sb, safe = a @ in_b.T, in_a @ b.T, np.maximum(n, 1)
            squares_a, squares_b = (a * a) @ in_b.T, in_a @ (b * b).T
            spread_a, spread_b = squares_a - sa * sa / safe, squares_b - sb * sb / safe
            usable = (n >= common_days) & (spread_a > 1e-12 * squares_a) & (spread_b > 1e-12 * squares_b)
            together = np.where(usable, a @ b.T - sa * sb / safe, -np.inf)
            out[start:start + TICKERS_AT_ONCE] = together / np.sqrt(np.where(usable, spread_a * spread_b, 1.0))
        return out

    def best(one: pa.Table, other: pa.Table) -> pa.Table:
        out = {"ticker": [], "peer": [], "correlation": []}
        itself = one.num_rows > 0 and one["one"][0] == one["other"][0]
        other = one if itself else other
        if one.num_rows and other.num_rows:
            values = correlations(one, other)
            names, others = (np.array(t["ticker"].to_pylist(), dtype=object) for t in (one, other))
            values[names[:, None] == others] = -np.inf
            # A block that meets itself has both directions of each pair already.
            sides = [(names, others, values), (others, names, values.T)][:1 if itself else 2]
            for tickers, found, table in sides:
                table = np.where(found == market, -np.inf, table)
                for ticker, row in zip(tickers, table):
                    least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                    order = sorted(np.nonzero((row >= least) & (row > -np.inf))[0], key=lambda j: (-row[j], found[j]))[:k]
                    out["ticker"] += [ticker] * len(order)
                    out["peer"] += list(found[order])
                    out["correlation"] += list(row[order])
        return pa.table({"ticker": pa.array(out["ticker"], pa.string()), "peer": pa.array(out["peer"], pa.string()),
                         "correlation": pa.array(out["correlation"], pa.float64())})

    found = left.groupBy("one", "other").cogroup(right.groupBy("one", "other")).applyInArrow(
        best, "ticker string, peer string, correlation double")
    order = Window.partitionBy("ticker").orderBy(F.desc("correlation"), "peer")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("ticker", "rank", "peer", "correlation"))


def peer_abnormal_returns(aligned: DataFrame, returns: DataFrame, peer_table: DataFrame) -> DataFrame:
    """Each event's return less the mean return of its ticker's peers on the same day.

    Peer returns are averaged once for each ticker and day with events.
    """
    dated = aligned.where(F.col("trading_date").isNotNull())
    days = dated.select("ticker", "trading_date").distinct().join(peer_table.select("ticker", "peer"), "ticker")
    moved = returns.where("return is not null").select(
        F.col("ticker").alias("peer"), F.col("date").alias("trading_date"), F.col("return").alias("moved"))
    means = (days.join(moved, ["peer", "trading_date"]).groupBy("ticker", "trading_date")
             .agg(F.count("*").alias("n_peers"), F.avg("moved").alias("peer_return")))
    return (dated.select("event_id", "ticker", "trading_date", "return").join(means, ["ticker", "trading_date"], "left")
            .select("event_id", "ticker", "trading_date", F.coalesce("n_peers", F.lit(0)).alias("n_peers"),
                    "peer_return", (F.col("return") - F.col("peer_return")).alias("peer_ar")))


def _cuts(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared residuals of the line through the first 1, 2, ... points, and its slope."""
    n = np.arange(1, len(x) + 1)
    sx, sy = np.cumsum(x), np.cumsum(y)
    xx, xy, yy = np.cumsum(x * x) - sx * sx / n, np.cumsum(x * y) - sx * sy / n, np.cumsum(y * y) - sy * sy / n
    slope = np.divide(xy, xx, out=np.zeros(len(x)), where=xx > 1e-12 * np.cumsum(x * x))
    return np.maximum(yy - slope * xy, 0.0), slope


def beta_breaks(returns: DataFrame, least_days: int = 250, market: str = MARKET_TICKER) -> DataFrame:
    """The date that best divides a ticker's history into two market models: one row per ticker with enough days.

    Running totals from both ends give the fit of every possible division in one pass.
    ``f_stat`` compares both lines with a single one; it stays small for steady tickers.
    """
    def divide(table: pa.Table) -> pa.Table:
        table = table.sort_by("date")
        x, y = table["market_return"].to_numpy(), table["return"].to_numpy()
        n, mx, my = len(x), x.mean(), y.mean()
        (before, _), (after, _) = _cuts(x - mx, y - my), _cuts((x - mx)[::-1], (y - my)[::-1])
        at = np.arange(least_days, n - least_days + 1)  # the first row of the second part
        both = before[at - 1] + after[n - at - 1]
        rounding = 1e-12 * (y * y).sum()
        cut = int(at[np.argmax(both <= both.min() + rounding)])
        s0, s1 = before[-1], before[cut - 1] + after[n - cut - 1]

        def slope(x: np.ndarray, y: np.ndarray) -> float:
            if x.min() == x.max():  # no single best line: the one with the smallest coefficients
                return float(x[0] * y.mean() / (1 + x[0] ** 2))
            return float(((x - x.mean()) * (y - y.mean())).sum() / ((x - x.mean()) ** 2).sum())

        return pa.table({
            "ticker": table["ticker"][:1], "n": [n], "break_date": table["date"][cut:cut + 1],
            "beta_before": [slope(x[:cut], y[:cut])], "beta_after": [slope(x[cut:], y[cut:])],
            "f_stat": pa.array([(s0 - s1) / 2 / (s1 / (n - 4)) if s1 > rounding else None], pa.float64())})

    rows = returns.where(OBSERVED).where(F.col("ticker") != market).select("ticker", "date", "return", "market_return")
    # Tickers with too few days are left out inside Spark, before any series is sent to Python.
    enough = F.count("*").over(Window.partitionBy("ticker")) >= 2 * least_days
    return rows.withColumn("enough", enough).where("enough").drop("enough").groupBy("ticker").applyInArrow(
        divide, "ticker string, n long, break_date date, beta_before double, beta_after double, f_stat double")


#: Share of the last volatility that the next one keeps.
DECAY = 0.94


def moving_volatility(values: np.ndarray, decay: float = DECAY) -> np.ndarray:
    """Volatility before each value: recent squares weigh more. The first value has none (NaN)."""
    out = np.full(len(values), np.nan)
    if len(values) > 1:
        squares = values * values
        out[1] = squares[0]
        for start in range(1, len(values) - 1, 512):  # powers of the decay stay within range
            new = squares[start:min(start + 512, len(values) - 1)]
            power = decay ** np.arange(1, len(new) + 1)
            out[start + 1:start + 1 + len(new)] = power * (out[start] + np.cumsum((1 - decay) * new / power))
    return np.sqrt(out)


def with_volatility(series: DataFrame, value: str) -> DataFrame:
    """Add ``volatility`` to the rows ``(ticker, date, value)`` of each ticker, in date order; null values are passed over."""
    def along(table: pa.Table) -> pa.Table:
        table = table.sort_by("date")
        values = table[value].to_numpy().astype(float)  # null becomes NaN
        known = ~np.isnan(values)
        volatility = np.full(len(values), np.nan)
        volatility[known] = moving_volatility(values[known])
        return table.append_column("volatility", pa.array(volatility, mask=np.isnan(volatility)))

    return series.select("ticker", "date", value).groupBy("ticker").applyInArrow(
        along, f"ticker string, date date, `{value}` double, volatility double")


def scaled_abnormal_returns(ar_panel: DataFrame) -> DataFrame:
    """Abnormal returns divided by their ticker's volatility up to the day before."""
    ar = F.when(F.abs("AR") < 1e-12, 0.0).otherwise(F.col("AR"))
    return with_volatility(ar_panel.select("ticker", "date", ar.alias("AR")), "AR").select(
        "date", "ticker", "AR", "volatility", (F.col("AR") / F.nullif("volatility", F.lit(0.0))).alias("scaled_ar"))
