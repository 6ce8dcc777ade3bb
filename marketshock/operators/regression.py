"""Least-squares fits expressed as Spark aggregates.

The market model is one grouped aggregate per ticker (``regr_intercept`` and
``regr_slope`` with partial aggregation), so no ticker's history is gathered
in one place. The cross-sectional regression reduces the data to the normal
equations ``X'X b = X'y``: one pass that sums k*(k+1)/2 + k products, after
which only a k-by-k system (k is the number of terms, not of rows) reaches
the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def market_model(returns: DataFrame, key: str = "ticker", y: str = "return",
                 x: str = "market_return") -> DataFrame:
    """Per key, OLS intercept ``alpha`` and slope ``beta`` of ``y`` on ``x``.

    Only rows where both values are present count (the whole history, event
    days included). With no such row both are null. When every such ``x``
    equals one value ``c`` (a single row included) ordinary least squares has
    no unique answer; the minimum-norm solution ``alpha = mean(y) / (1 + c^2)``,
    ``beta = c * alpha`` is returned, as a least-squares solver would.
    """
    yc, xc = F.col(y), F.col(x)
    complete = yc.isNotNull() & xc.isNotNull() & ~F.isnan(yc) & ~F.isnan(xc)
    x_used = F.when(complete, xc)
    stats = returns.groupBy(key).agg(
        F.count(x_used).alias("_n"),
        F.regr_intercept(F.when(complete, yc), x_used).alias("_a"),
        F.regr_slope(F.when(complete, yc), x_used).alias("_b"),
        F.min(x_used).alias("_xmin"),
        F.max(x_used).alias("_xmax"),
        F.avg(F.when(complete, yc)).alias("_ymean"),
    )
    constant_x = F.col("_xmin") == F.col("_xmax")
    c = F.col("_xmin")
    alpha_const = F.col("_ymean") / (F.lit(1.0) + c * c)
    alpha = (F.when(F.col("_n") == 0, F.lit(None).cast("double"))
             .when(constant_x, alpha_const)
             .otherwise(F.col("_a")))
    beta = (F.when(F.col("_n") == 0, F.lit(None).cast("double"))
            .when(constant_x, c * alpha_const)
            .otherwise(F.col("_b")))
    return stats.select(F.col(key), alpha.alias("alpha"), beta.alias("beta"))


def normal_equations(df: DataFrame, y: str, terms: Sequence[tuple[str, Column]]
                     ) -> tuple[int, np.ndarray, np.ndarray]:
    """Aggregate ``n``, ``X'X`` and ``X'y`` for the given regressor columns.

    ``terms`` lists ``(name, column)`` pairs; include a constant column for an
    intercept. Rows with a null response or regressor must be filtered first.
    """
    k = len(terms)
    cols = [c for _, c in terms]
    exprs = [F.count(F.lit(1)).alias("n")]
    for i in range(k):
        exprs.append(F.sum(cols[i] * F.col(y)).alias(f"xy_{i}"))
        for j in range(i, k):
            exprs.append(F.sum(cols[i] * cols[j]).alias(f"xx_{i}_{j}"))
    row = df.agg(*exprs).first()
    n = int(row["n"])
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for i in range(k):
        xty[i] = row[f"xy_{i}"] or 0.0
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"] or 0.0
    return n, xtx, xty


def solve_least_squares(xtx: np.ndarray, xty: np.ndarray) -> np.ndarray:
    """Minimum-norm solution of the normal equations (robust to collinear terms)."""
    coef, *_ = np.linalg.lstsq(xtx, xty, rcond=None)
    return coef
