"""Least squares with an effect for every level of two keys that have many levels.

No level gets a column. Rows are first summed up to the pairs of levels that occur
together. The effects are then taken out of the pairs' means by subtracting the means of one key's
levels and of the other's in turn; conjugate gradients make these passes converge fast. What is
left of each regressor goes into a small system of equations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketshock.session import materialize

#: What may be left of an effect, as a share of the column's own variation.
PRECISION = 1e-12
#: So many pairs of levels are solved in memory, where a pass takes no Spark job; more of them stay distributed.
PAIRS_HELD = 500_000
#: A regressor with a smaller share of its variation left has none of its own.
COLLINEAR = 1e-9


@dataclass
class Fit:
    """Coefficients and standard errors (NaN where the rows do not settle them), row count and explained share."""

    coefficients: np.ndarray
    errors: np.ndarray
    n: int
    r2: float


def _without_means(cells: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Subtract the mean of each level of ``key``, pairs counted by their rows."""
    means = cells.groupBy(key).agg(*[(F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(f"mean_{c}") for c in columns])
    left = cells.join(means, key)
    return left.withColumns({c: F.col(c) - F.col(f"mean_{c}") for c in columns}).drop(*[f"mean_{c}" for c in columns])


def _connected_parts(cells: DataFrame, one: str, other: str) -> int:
    """Number of groups of levels that no pair connects; each costs one effect less."""
    marks = cells.select(one, other, F.col(one).alias("mark"))
    state = None
    while True:
        for key in (other, one):
            least = marks.groupBy(key).agg(F.min("mark").alias("mark"))
            marks = marks.drop("mark").join(least, key)
        marks = materialize(marks.select(one, other, "mark"))
        before, state = state, marks.agg(F.countDistinct("mark"), F.sum(F.xxhash64(one, "mark").cast("decimal(38,0)"))).first()
        if state == before:
            return state[0]


def _take_out_effects(cells: DataFrame, one: str, other: str, columns: list[str]) -> DataFrame:
    """What the levels of both keys leave of ``columns``."""
    ahead, rest = [f"ahead_{c}" for c in columns], [f"rest_{c}" for c in columns]

    def moved(df: DataFrame, source: list[str], target: list[str]) -> DataFrame:
        """What one more pass over both keys would take off ``source``."""
        out = df.withColumns(dict(zip(target, map(F.col, source))))
        for key in (one, other, one):
            out = _without_means(out, key, target)
        return out.withColumns({t: F.col(s) - F.col(t) for s, t in zip(source, target)})

    size = cells.agg(*[F.sum(F.col(c) ** 2 * F.col("n")) for c in columns]).first()
    state = moved(_without_means(cells, one, columns), columns, rest)
    state = materialize(state.withColumns(dict(zip(ahead, map(F.col, rest)))))
    while True:
        step = [f"step_{c}" for c in columns]
        state = materialize(moved(state, ahead, step))
        products = state.agg(*[F.sum(F.col(a) * F.col(b) * F.col("n")) for r, p, q in zip(rest, ahead, step)
                               for a, b in ((r, r), (p, q), (r, q), (q, q))]).first()
        changes, going = {}, False
        for i, (c, r, p, q) in enumerate(zip(columns, rest, ahead, step)):
            rr, pq, rq, qq = products[4 * i:4 * i + 4]
            if rr <= PRECISION ** 2 * size[i] or pq <= 0:
                changes[p] = F.lit(0.0)  # this column is done
                continue
            going = True
            along = rr / pq
            turn = max(rr - 2 * along * rq + along * along * qq, 0.0) / rr
            changes |= {c: F.col(c) - along * F.col(p), r: F.col(r) - along * F.col(q),
                        p: F.col(r) - along * F.col(q) + turn * F.col(p)}
        state = state.withColumns(changes).drop(*step)
        if not going:
            return state


def _solve_held(one: np.ndarray, other: np.ndarray, n: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, int]:
    """Both results in memory: what the levels leave of the columns of ``values``, and the number of connected parts."""
    codes = [np.unique(key, return_inverse=True)[1] for key in (one, other)]

    def without_means(v: np.ndarray, code: np.ndarray) -> np.ndarray:
        sums = np.stack([np.bincount(code, column * n) for column in v.T], axis=1)
        return v - (sums / np.bincount(code, n)[:, None])[code]

    def moved(v: np.ndarray) -> np.ndarray:
        left = v
        for code in (codes[0], codes[1], codes[0]):
            left = without_means(left, code)
        return v - left

    def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a * b * n[:, None]).sum(axis=0)

    enough = PRECISION ** 2 * product(values, values)
    left = without_means(values, codes[0])
    rest = moved(left)
    ahead, size = rest, product(rest, rest)
    while (size > enough).any():
        step = moved(ahead)
        along = np.where(size > enough, size / np.maximum(product(ahead, step), 1e-300), 0.0)
        left, rest = left - along * ahead, rest - along * step
        before, size = size, np.where(size > enough, product(rest, rest), 0.0)
        ahead = rest + size / np.maximum(before, 1e-300) * ahead

    marks, last = codes[0], None
    while last is None or (marks != last).any():
        last = marks
        for code in (codes[1], codes[0]):
            least = np.full(code.max() + 1, len(n))
            np.minimum.at(least, code, marks)
            marks = least[code]
    return left, len(np.unique(marks))


def fit(rows: DataFrame, y: str, regressors: Sequence[str], one: str, other: str) -> Fit | None:
    """Regress ``y`` on ``regressors`` and an effect for every level of ``one`` and of ``other``.

    All columns must be free of nulls. Returns None without rows. Where regressors and effects are collinear,
    coefficients that equally good fits disagree on are NaN.
    """
    names = [y, *regressors]
    centre = rows.agg(F.count("*"), *[F.avg(c) for c in names], *[F.stddev_pop(c) for c in names]).first()
    n, means, spreads = centre[0], centre[1:len(names) + 1], centre[len(names) + 1:]
    if not n:
        return None
    scales = np.array([s if s > 1e-12 * abs(m) else 1.0 for s, m in zip(spreads, means)])
    columns = [f"v{i}" for i in range(len(names))]
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    scaled = rows.select(one, other, *[((F.col(c) - m) / float(s)).alias(v)
                                       for c, m, s, v in zip(names, means, scales, columns)])
    cells = materialize(scaled.groupBy(one, other).agg(
        F.count("*").alias("n"), *[F.avg(v).alias(v) for v in columns],
        *[(F.covar_pop(columns[i], columns[j]) * F.count("*")).alias(f"within_{i}_{j}") for i, j in pairs]))

    within = cells.agg(*[F.sum(f"within_{i}_{j}") for i, j in pairs]).first()
    pairs_of_levels = cells.select(one, other, "n", *columns)
    if cells.count() <= PAIRS_HELD:
        held = pairs_of_levels.toPandas()
        left, parts = _solve_held(*(held[c].to_numpy() for c in (one, other, "n")), held[columns].to_numpy())
        between = [(left[:, i] * left[:, j] * held.n).sum() for i, j in pairs]
    else:
        parts = _connected_parts(cells, one, other)
        left = _take_out_effects(pairs_of_levels, one, other, columns)
        between = left.agg(*[F.sum(F.col(columns[i]) * F.col(columns[j]) * F.col("n")) for i, j in pairs]).first()
    products = np.zeros((len(names), len(names)))
    for (i, j), a, b in zip(pairs, within, between):
        products[i, j] = products[j, i] = (a + b) / n

    levels = cells.agg(F.countDistinct(one), F.countDistinct(other)).first()
    values, vectors = np.linalg.eigh(products[1:, 1:])
    free = values > COLLINEAR
    inverse = (vectors[:, free] / values[free]) @ vectors[:, free].T
    settled = (np.abs(vectors[:, ~free]) < 1e-6).all(axis=1)
    slopes = inverse @ products[1:, 0]
    unexplained = max(products[0, 0] - slopes @ products[1:, 0], 0.0)
    freedom = n - (levels[0] + levels[1] - parts) - int(free.sum())
    errors = np.sqrt(unexplained / freedom * np.diag(inverse)) if freedom > 0 else np.full(len(slopes), np.nan)
    back = np.where(settled, scales[0] / scales[1:], np.nan)
    varies = spreads[0] > 1e-12 * abs(means[0])
    return Fit(slopes * back, errors * back, n, float(1 - unexplained) if varies else float("nan"))
