"""Three-phase search against scoring every pair."""

from __future__ import annotations

import math
import random

import pytest

from marketshock.llm import top_k

SCHEMA = "vec_id long, embedding array<float>, score string"


def plain(vectors: dict[int, list[int]], queries: list[int], k: int) -> set[tuple]:
    out = set()
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("rows,segments", [(400, 2), (400, 3), (7, 2), (3, 4)])
def test_results_equal_those_of_all_pairs(spark, monkeypatch, rows, segments):
    monkeypatch.setattr(top_k, "SLICE_ROWS", 90)
    monkeypatch.setattr(top_k, "BLOCK_QUERIES", 11)
    rng = random.Random(rows + segments)
    common = [rng.uniform(-1, 1) for _ in range(10)]
    data = [(i, common if i % 3 == 0 else [rng.uniform(-1, 1) for _ in range(10)], "") for i in range(rows)]
    odd = [(1000, None, ""), (1001, [1.0, None], ""), (1002, [math.nan] * 10, ""), (1003, [math.inf] * 10, "")]
    table = spark.createDataFrame(data + odd, SCHEMA)
    vectors = top_k.whole_components(table)
    queries = vectors.where("vec_id % 10 = 0 or vec_id > 390").withColumnRenamed("vec_id", "query_id")
    found = {tuple(r) for r in top_k.top_k(vectors, queries, 5, segments).collect()}
    import numpy as np

    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v, _ in data}
    assert found == plain(whole, [i for i in whole if i % 10 == 0 or i > 390], 5)


def test_empty_tables(spark):
    vectors = top_k.whole_components(spark.createDataFrame([], SCHEMA))
    assert top_k.top_k(vectors, vectors.withColumnRenamed("vec_id", "query_id")).collect() == []


def test_repeated_rows_count_once(spark):
    table = spark.createDataFrame([(1, [1.0], ""), (1, [1.0], ""), (2, [0.5], ""), (2, [0.5], "")], SCHEMA)
    vectors = top_k.whole_components(table)
    found = top_k.top_k(vectors, vectors.withColumnRenamed("vec_id", "query_id")).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in found) == [(1, 1, 2), (2, 1, 1)]
