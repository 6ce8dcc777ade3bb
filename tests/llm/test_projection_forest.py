"""Nearest neighbours found by the forest, against comparing all vectors."""

from __future__ import annotations

import numpy as np
import pytest

from marketshock.llm import projection_forest as forest


def exact(vectors: dict[int, np.ndarray], query: int, k: int) -> list[tuple[int, float]]:
    scores = [(-float(np.sum(v * vectors[query])), i) for i, v in vectors.items() if i != query]
    return [(i, -s) for s, i in sorted(scores)[:k]]


def table(spark, vectors):
    rows = [(int(i), None if v is None else [None if c is None else float(c) for c in v]) for i, v in vectors]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "'x' as leaf", "1 as part")


def search(spark, vectors, step=1, **options):
    usable = forest.usable_vectors(table(spark, vectors))
    return forest.nearest(usable, usable.where(f"vec_id % {step} = 0").withColumnRenamed("vec_id", "query_id"), **options)


def test_most_true_neighbours_are_found(spark, monkeypatch):
    monkeypatch.setattr(forest, "BLOCK_ROWS", 500)  # several tasks for each tree
    monkeypatch.setattr(forest, "HELD_ROWS", 70)
    monkeypatch.setattr(forest, "BLOCK_QUERIES", 50)
    random = np.random.default_rng(1)
    vectors = {i: v for i, v in enumerate(random.normal(size=(3000, 24)))}
    found = search(spark, vectors.items(), step=20).toPandas()
    assert len(found) == 150 * 20
    hits = 0
    for query, rows in found.groupby("query_id"):
        assert sorted(rows["rank"]) == list(range(1, 21))
        true = {i for i, _ in exact(vectors, query, 20)}
        hits += len(true & set(rows.vec_id))
        for row in rows.itertuples():
            assert row.score == pytest.approx(float(vectors[query] @ vectors[row.vec_id]), abs=1e-12)
    assert hits >= 0.9 * len(found)


def test_each_vector_goes_to_one_task_of_a_tree(spark):
    placed = spark.range(300).selectExpr("id AS vec_id", "array(1.0D) AS v", "explode(array(0, 5)) AS leaf")
    layout = spark.createDataFrame([(leaf, leaf // 4, 3) for leaf in range(8)], "leaf int, block int, parts int")
    dealt = forest.in_blocks(placed, layout)
    assert dealt.count() == 2 * 300
    assert dealt.select("block", "part").distinct().count() == 2 * 3


def test_small_tables_are_searched_whole(spark):
    # Equal vectors, a repeated row, and vectors that take no part.
    vectors = [(i, [1.0, 0.5]) for i in range(30)] + [(40, [0.0, 0.0]), (41, None), (42, [1.0, None]),
                                                     (43, [float("nan"), 1.0]), (44, [float("inf"), 1.0]),
                                                     (3, [1.0, 0.5]), (50, [3.0, 1.0]), (51, [-1.0])]
    found = {}
    for row in search(spark, vectors, k=4).collect():
        found.setdefault(row.query_id, {})[row["rank"]] = (row.vec_id, row.score)
    assert set(found) == {*range(30), 50, 51}
    assert found[0] == {1: (50, 3.5), 2: (1, 1.25), 3: (2, 1.25), 4: (3, 1.25)}
    assert found[50] == {i + 1: (i, 3.5) for i in range(4)}


@pytest.mark.parametrize("vectors", [[], [(1, [1.0, 2.0])], [(1, None)]])
def test_too_few_vectors_give_an_empty_result(spark, vectors):
    result = search(spark, vectors)
    assert result.columns == ["query_id", "rank", "vec_id", "score"]
    assert result.count() == 0


def test_fewer_others_than_asked_for_are_all_returned(spark):
    found = search(spark, [(1, [1.0]), (2, [2.0]), (3, [-1.0])]).collect()
    assert {(r.query_id, r["rank"], r.vec_id) for r in found} == {(1, 1, 2), (1, 2, 3), (2, 1, 1), (2, 2, 3),
                                                                 (3, 1, 1), (3, 2, 2)}


def test_registered_job_searches_for_every_twentieth_vector(spark, odd):
    result = forest.similar_embeddings(spark, odd)
    assert result.where("query_id % 20 <> 0 or vec_id = query_id").count() == 0
    assert result.groupBy("query_id").count().where("count <> 20").count() == 0
