"""Whitened embeddings against numpy on the distinct vectors."""

from __future__ import annotations

import numpy as np
import pytest

from marketshock.llm import whitening


def embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "'x' as x", "1 as weight")


def by_numpy(x: np.ndarray, weights: np.ndarray, components: int):
    mean = weights @ x / weights.sum()
    spread = ((x - mean) * weights[:, None]).T @ (x - mean) / weights.sum()
    values, vectors = np.linalg.eigh(spread)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    return (x - mean) @ vectors / np.sqrt(values), values / np.trace(spread)


@pytest.mark.parametrize("weigh_by_rows", [False, True])
def test_values_equal_those_of_numpy(spark, weigh_by_rows):
    random = np.random.default_rng(0)
    vectors = random.normal(size=(300, 6)) * [5, 3, 2, 1, 0.5, 0.2]
    ids = [*range(300), *range(300, 900)]  # 600 copies of one vector
    rows = [(i, vectors[i if i < 300 else 7].tolist()) for i in ids]
    found = whitening.whiten(whitening.whole_vectors(embeddings(spark, rows)), weigh_by_rows=weigh_by_rows).toPandas()
    assert len(found) == 900 * 4

    x = np.floor(256 * vectors).astype(int)
    weights = np.where(np.arange(300) == 7, 601, 1) if weigh_by_rows else np.ones(300, dtype=int)
    white, explained = by_numpy(x.astype(float), weights, 4)
    n = weights.sum()
    deviation = ((n * x - weights @ x) ** 2).sum(axis=1)
    assert set(found.n) == {n}
    assert found.identity_error.max() < 1e-9
    for component, part in found.groupby("component"):
        values = part.set_index("vec_id").sort_index()
        sign = np.sign(values.whitened[0] * white[0, component - 1])
        source = [i if i < 300 else 7 for i in values.index]
        assert np.allclose(values.whitened, sign * white[source, component - 1], atol=1e-9)
        assert np.allclose(values.explained, explained[component - 1])
        assert (values.deviation == deviation[source]).all()


def test_unusable_vectors_are_left_out_and_short_ones_filled_up(spark):
    rows = [(1, None), (2, [1.0, None]), (3, [float("nan"), 0.0]), (4, [float("-inf"), 0.0]), (5, [1.0]),
            (6, [1.0, 0.0]), (7, [0.0, -0.001]), (7, [0.0, -0.001]), (8, [])]
    found = whitening.whiten(whitening.whole_vectors(embeddings(spark, rows)), components=1).collect()
    assert sorted(r.vec_id for r in found) == [5, 6, 7, 7, 8]
    assert {r.n for r in found} == {3}
    assert len({r.whitened for r in found if r.vec_id in (5, 6)}) == 1


def test_components_without_variance_have_no_values(spark):
    found = whitening.whiten(whitening.whole_vectors(embeddings(spark, [(1, [2.0, 1.0]), (2, [2.0, 1.0])]))).collect()
    assert [(r.component, r.n, r.deviation, r.whitened, r.explained) for r in found if r.vec_id == 1] == [
        (1, 1, 0, None, 0.0), (2, 1, 0, None, 0.0)]


def test_empty_table_gives_an_empty_result(spark):
    assert whitening.whiten(whitening.whole_vectors(embeddings(spark, []))).count() == 0


def test_registered_job_covers_the_table(spark, odd):
    result = whitening.whitened_embeddings(spark, odd)
    usable = whitening.whole_vectors(spark.read.parquet(f"{odd}/embeddings.parquet"))
    assert result.count() == 4 * usable.count()
    assert result.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
