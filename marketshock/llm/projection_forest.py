"""Approximate nearest neighbours by inner product, with a forest of random-projection trees.

A tree splits vectors by one random direction at every level, at the median of those that
reach the node. Directions and medians come from a bounded sample; every vector is put into
one leaf of each tree. A query opens leaves of all trees in one order, taken from a shared
priority queue: first those where a neighbour is likeliest. Vectors of opened leaves are
scored exactly.

How far a query searches is measured, not guessed. The true neighbours of some queries are
found by comparing them with all vectors, and the limit is set where enough of these
neighbours lie in opened leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketshock.llm.common import bounded_sample, dense_rows, read_table
from marketshock.llm.top_k import first_of_equal
from marketshock.session import materialize

#: Numbers in the sample that places the splits (32,768 vectors of 64 components).
SAMPLE_NUMBERS = 1 << 21
#: Queries whose true neighbours set the search limit.
TRIAL_QUERIES = 256
#: Vectors of 64 components that a task holds (fewer if longer), while up to so many queries at a time pass by,
#: and how many of the vectors are compared with these in one step.
BLOCK_ROWS, BLOCK_QUERIES, HELD_ROWS = 1 << 17, 512, 4096
#: Blocks that a tree has at least, so that small tables use several tasks too.
LEAST_BLOCKS = 8
FOUND = "query_id long, vec_id long, score double"


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``(vec_id, v)`` of all vectors but null, zero, incomplete and non-finite ones."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (embeddings.where(finite & F.exists("embedding", lambda c: c != 0))
            .select("vec_id", F.col("embedding").alias("v")))


@dataclass
class Forest:
    """Split directions, split points, and how neighbours of a query spread around it.

    Nodes are numbered from the root, level by level: those below node ``i`` are ``2i + 1``
    and ``2i + 2``. Leaves are numbered through all trees.
    """

    directions: np.ndarray  # tree, level, component
    splits: np.ndarray  # tree, node
    slope: np.ndarray | float = 1.0  # a neighbour's expected projection for each unit of the query's
    offset: np.ndarray | float = 0.0
    spread: np.ndarray | float = 1.0
    limit: float = np.inf

    @property
    def depth(self) -> int:
        return self.directions.shape[1]

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return np.einsum("nc,tlc->ntl", vectors, self.directions, optimize=True)

    def paths(self, vectors: np.ndarray) -> np.ndarray:
        """Nodes from the root to the leaf that every vector passes in every tree."""
        along, trees = self.project(vectors), np.arange(len(self.splits))
        nodes = np.zeros((*along.shape[:2], self.depth + 1), dtype=np.int64)
        for level in range(self.depth):
            at = nodes[:, :, level]
            nodes[:, :, level + 1] = 2 * at + 1 + (along[:, :, level] > self.splits[trees, at])
        return nodes

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        first = 2 ** self.depth - 1
        return self.paths(vectors)[:, :, -1] - first + np.arange(len(self.splits)) * (first + 1)

    def side_costs(self, queries: np.ndarray) -> np.ndarray:
        """For each query, tree and node but the roots: minus the log of the share of neighbours that turn there."""
        level = np.repeat(np.arange(self.depth), 2 ** np.arange(self.depth))
        expected = self.slope * self.project(queries) + self.offset
        ahead = 1.7 * ((expected / self.spread)[:, :, level] - self.splits / np.broadcast_to(
            self.spread, self.directions.shape[:2])[:, level])
        return np.stack([np.logaddexp(0, ahead), np.logaddexp(0, -ahead)], axis=3).reshape(*ahead.shape[:2], -1)

    def open_leaves(self, costs: list[list[float]], sizes: np.ndarray, enough: int) -> list[int]:
        """Leaves that one query opens, likeliest first, out of one queue for all trees.

        It goes on to the limit, and further until one tree alone has shown ``enough`` vectors.
        """
        first, opened, shown = 2 ** self.depth - 1, [], [0] * len(costs)
        queue = [(0.0, tree, 0) for tree in range(len(costs))]
        while queue and (queue[0][0] <= self.limit or max(shown) < enough):
            cost, tree, node = heapq.heappop(queue)
            if node < first:
                for below in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(queue, (cost + costs[tree][below - 1], tree, below))
            else:
                leaf = node - first + tree * (first + 1)
                opened.append(leaf)
                shown[tree] += sizes[leaf]
        return opened


def plant(sample: np.ndarray, trees: int, depth: int, seed: int = 0) -> Forest:
    """Trees with orthogonal random directions, split at the medians of ``sample``."""
    random = np.random.default_rng(seed)
    depth = min(depth, sample.shape[1])
    directions = np.stack([np.linalg.qr(random.normal(size=(sample.shape[1], depth)))[0].T for _ in range(trees)])
    splits = np.zeros((trees, 2 ** depth - 1))
    for tree in range(trees):
        groups = [np.arange(len(sample))]
        along = sample @ directions[tree].T
        for node in range(len(splits[tree])):
            rows = groups[node]
            level = int(np.log2(node + 1))
            splits[tree, node] = np.median(along[rows, level]) if len(rows) else 0.0
            right = along[rows, level] > splits[tree, node]
            groups += [rows[~right], rows[right]]
    return Forest(directions, splits)


def true_neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Exact result for few queries, which every task compares with all its vectors.

    Returns ``(query_id, rank, vec_id, score, v)``. The queries are held in memory.
    """
    held = queries.toArrow()
    ids = held["query_id"].to_numpy()

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = max([len(v) for c in (held["v"], batch["v"]) for v in c], default=0)
            scores = dense_rows(held["v"], width) @ dense_rows(batch["v"], width).T
            scores[ids[:, None] == batch["vec_id"].to_numpy()] = -np.inf
            count = min(k, len(batch))
            top = np.argpartition(-scores, count - 1, axis=1)[:, :count]
            q, r = np.repeat(np.arange(len(ids)), count), top.ravel()
            real = np.isfinite(scores[q, r])
            q, r = q[real], r[real]
            yield pa.record_batch({"query_id": ids[q], "vec_id": batch["vec_id"].take(pa.array(r)),
                                   "score": scores[q, r], "v": batch["v"].take(pa.array(r))})

    kind = vectors.schema["v"].dataType.simpleString()
    found = vectors.mapInArrow(best, f"{FOUND}, v {kind}")
    return _nearest(found, k)


def _nearest(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def set_limit(forest: Forest, queries: np.ndarray, neighbours: np.ndarray, recall: float) -> None:
    """Learn where neighbours lie around their queries, and how far a search must go to find ``recall`` of them."""
    if not len(queries) or not forest.depth:
        return
    x, y = forest.project(queries), forest.project(neighbours)
    dx, dy = x - x.mean(axis=0), y - y.mean(axis=0)
    forest.slope = (dx * dy).sum(axis=0) / np.maximum((dx * dx).sum(axis=0), 1e-300)
    forest.offset = y.mean(axis=0) - forest.slope * x.mean(axis=0)
    forest.spread = np.maximum((y - forest.slope * x - forest.offset).std(axis=0), 1e-9 + 1e-3 * np.abs(y).max())
    passed = forest.paths(neighbours)[:, :, 1:] - 1
    needed = np.concatenate([np.take_along_axis(forest.side_costs(queries[i:i + 256]), passed[i:i + 256], axis=2)
                             .sum(axis=2).min(axis=1) for i in range(0, len(queries), 256)])
    forest.limit = float(np.quantile(needed, recall))


def in_blocks(placed: DataFrame, layout: DataFrame) -> DataFrame:
    """Add ``block`` and ``part`` to vectors with a ``leaf``: one task each, however many queries there are."""
    return placed.join(layout, "leaf").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = 4, leaf_rows: int = 64,
            recall: float = 0.95) -> DataFrame:
    """The ``k`` vectors of largest inner product that each query finds: ``(query_id, rank, vec_id, score)``.

    ``vectors`` has ``(vec_id, v)`` and ``queries`` has ``(query_id, v)``. A vector is no result
    of the query with its own id. Ties go to the smaller ``vec_id``; with fewer than ``k`` others,
    all are returned. ``recall`` is the share of true neighbours to aim at. Scores are in double
    precision. Shorter vectors count as if filled up with zeros. Of a repeated ``vec_id`` the best
    vector counts, of a repeated ``query_id`` the smallest. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    vectors = materialize(first_of_equal(vectors.distinct(), k + 1))
    queries = materialize(queries.groupBy("query_id").agg(F.min("v").alias("v")))
    size = vectors.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("width")).first()
    asked = queries.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("width")).first()
    if not size.n or not asked.n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = max(size.width, asked.width)

    sample = bounded_sample(vectors, "vec_id", max(SAMPLE_NUMBERS // width, 1)).select("v").toArrow()["v"]
    depth = int(np.log2(max(min(size.n / leaf_rows, len(sample) / 8), 1)))
    forest = plant(dense_rows(sample, width), trees, depth)
    trial = bounded_sample(queries, "query_id", TRIAL_QUERIES)
    pairs = (true_neighbours(vectors, trial, k).select("query_id", F.col("v").alias("near"))
             .join(trial, "query_id").toArrow())
    set_limit(forest, dense_rows(pairs["v"], width), dense_rows(pairs["near"], width), recall)

    @F.pandas_udf("array<int>")
    def leaves(v: pd.Series) -> pd.Series:
        return pd.Series(list(forest.leaves(dense_rows(pa.array(v), width)).astype(np.int32)))

    placed = vectors.withColumn("leaf", F.explode(leaves("v")))
    sizes = np.zeros(trees * 2 ** forest.depth, dtype=np.int64)
    for leaf, count in placed.groupBy("leaf").count().collect():
        sizes[leaf] = count
    # Neighbouring leaves of a tree share a block; a block with more rows than a task holds is split by vector.
    held = max(min(BLOCK_ROWS * 64 // max(width, 64), -(-size.n // LEAST_BLOCKS)), 1)
    before = np.cumsum(sizes.reshape(trees, -1), axis=1).ravel() - sizes
    block = before // held + np.repeat(np.arange(trees), 2 ** forest.depth) * (size.n // held + 1)
    parts = -(-np.bincount(block, weights=sizes).astype(np.int64) // held)
    first_leaf = np.searchsorted(block, np.arange(len(parts) + 1))

    @F.pandas_udf("array<struct<block: int, parts: int, leaves: binary>>")
    def opened(v: pd.Series) -> pd.Series:
        found = []
        for start in range(0, len(v), 64):
            costs = forest.side_costs(dense_rows(pa.array(v[start:start + 64]), width))
            for row in costs:
                mine = np.zeros(len(sizes), dtype=bool)
                mine[forest.open_leaves(row.tolist(), sizes, k + 1)] = True
                found.append([{"block": b, "parts": parts[b],
                               "leaves": np.packbits(mine[first_leaf[b]:first_leaf[b + 1]]).tobytes()}
                              for b in np.unique(block[mine])])
        return pd.Series(found)

    layout = F.broadcast(spark.createDataFrame(  # one short row for each leaf
        pd.DataFrame({"leaf": np.arange(len(sizes)), "block": block, "parts": parts[block]}),
        "leaf int, block int, parts int"))
    rows = in_blocks(placed, layout)
    wanted = (queries.repartition(-(-asked.n // BLOCK_QUERIES) * 2, "query_id").select("*", F.inline(opened("v")))
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))

    # Each vector goes to one task for each tree. There its block comes first, by leaf; then the queries pass by.
    group = ["block", "part"]
    both = (rows.select(*group, "leaf", F.col("vec_id").alias("id"), "v", F.lit(None).cast("binary").alias("leaves"))
            .union(wanted.select(*group, F.lit(len(sizes)).alias("leaf"), F.col("query_id").alias("id"), "v", "leaves")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, shown = None, []
        for batch in batches:
            keys = np.stack([batch[c].to_numpy() for c in group], axis=1)
            ends = [*(np.nonzero((keys[1:] != keys[:-1]).any(axis=1))[0] + 1), len(keys)]
            for low, high in zip([0, *ends], ends):
                if before != (before := tuple(keys[low])):
                    shown = []
                piece = batch.slice(low, high - low)
                vectors = int((piece["leaf"].to_numpy() < len(sizes)).sum())
                for start in range(0, vectors, HELD_ROWS):
                    rows = piece.slice(start, min(HELD_ROWS, vectors - start))
                    shown.append((rows["leaf"].to_numpy(), rows["id"].to_numpy(), dense_rows(rows["v"], width)))
                for start in range(vectors, len(piece), BLOCK_QUERIES):
                    finder = LeafSearch(k, width, piece.slice(start, BLOCK_QUERIES), first_leaf[before[0]])
                    for rows in shown:
                        finder.show(*rows)
                    yield finder.result()

    found = both.repartition(int(parts.sum()), *group).sortWithinPartitions(*group, "leaf").mapInArrow(search, FOUND)
    # Trees show the same vector again. Dealt by query, its scores meet where the query's neighbours are ranked.
    return (_nearest(found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), k)
            .select("query_id", "rank", "vec_id", "score"))


class LeafSearch:
    """The best vectors so far of some queries, while the vectors of the leaves pass by."""

    def __init__(self, k: int, width: int, queries: pa.RecordBatch, first_leaf: int):
        """``queries`` has ``id``, ``v`` and ``leaves``: one bit for each leaf from ``first_leaf`` on, set if opened."""
        self.k = k
        self.ids, self.queries = queries["id"].to_numpy(), dense_rows(queries["v"], width)
        bits = np.stack([np.unpackbits(np.frombuffer(b, dtype=np.uint8)) for b in queries["leaves"].to_pylist()])
        self.asked_leaf, self.asking = np.nonzero(bits.T)
        self.asked_leaf += first_leaf
        self.found = [np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)]  # query, id, score
        self.least = np.full(len(self.ids), -np.inf)

    def show(self, leaf: np.ndarray, ids: np.ndarray, v: np.ndarray) -> None:
        """Score vectors, sorted by leaf, for the queries that open their leaf."""
        scores = np.full((len(self.ids), len(v)), -np.inf)
        leaves, start = np.unique(leaf, return_index=True)
        for leaf, low, high in zip(leaves, start, [*start[1:], len(v)]):
            who = self.asking[slice(*np.searchsorted(self.asked_leaf, [leaf, leaf + 1]))]
            scores[who, low:high] = self.queries[who] @ v[low:high].T
        scores[self.ids[:, None] == ids] = -np.inf
        # Products of matrices may differ in the last digit between equal vectors: keep near ties, then add up anew.
        slack = 1e-12 * np.linalg.norm(self.queries, axis=1) * np.linalg.norm(v, axis=1).max(initial=0.0)
        if len(v) > self.k:
            best = -np.partition(-scores, self.k - 1, axis=1)[:, self.k - 1]
        else:
            best = np.full(len(scores), -np.inf)
        q, r = np.nonzero((scores >= (np.maximum(best, self.least) - slack)[:, None]) & (scores > -np.inf))
        exact = np.concatenate([np.zeros(0), *((self.queries[q[s:s + 8192]] * v[r[s:s + 8192]]).sum(axis=1)
                                               for s in range(0, len(q), 8192))])
        q, i, score = (np.concatenate(pair) for pair in zip(self.found, (q, ids[r], exact)))
        order = np.lexsort((i, -score, q))
        q, i, score = q[order], i[order], score[order]
        # Other trees show the same vector again, with the same score.
        new = np.ones(len(q), dtype=bool)
        new[1:] = (q[1:] != q[:-1]) | (i[1:] != i[:-1]) | (score[1:] != score[:-1])
        q, i, score = q[new], i[new], score[new]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        self.found = [column[rank < self.k] for column in (q, i, score)]
        self.least[q[rank == self.k - 1]] = score[rank == self.k - 1]

    def result(self) -> pa.RecordBatch:
        query, ids, score = self.found
        return pa.record_batch({"query_id": self.ids[query], "vec_id": ids, "score": score})


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty nearest others of every twentieth vector, searched in the whole ``embeddings`` table."""
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"))
    return nearest(vectors, vectors.where("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id"))
