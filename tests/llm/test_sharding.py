"""Balanced shards by differencing."""

from __future__ import annotations

import random
import zlib

import pandas as pd

from marketshock.llm import sharding

SCHEMA = "doc_id long, text string, shard string"


def test_known_example():
    places = sharding.difference([8, 7, 6, 5, 4], 2)
    sums = [sum(s for s, p in zip((8, 7, 6, 5, 4), places) if p == k) for k in (0, 1)]
    assert sorted(sums) == [14, 16]


def test_many_sizes_are_balanced():
    rng = random.Random(1)
    sizes = [rng.randint(1, 1000) for _ in range(3000)] + [40_000]
    places = sharding.difference(sizes, 24)
    sums = [sum(s for s, p in zip(sizes, places) if p == k) for k in range(24)]
    assert max(sums) - min(sums) <= 2
    assert sharding.difference([], 3) == []


def check(found: pd.DataFrame, texts: dict[int, str | None], shards: int) -> pd.Series:
    assert sorted(found.doc_id) == sorted(texts)
    for r in found.itertuples():
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size_, r.text_crc32) == (len(raw) + 8, zlib.crc32(raw))
    for _, slots in found.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    return found.groupby("shard").size_.sum().reindex(range(shards), fill_value=0)


def test_bytes_are_balanced_and_equal_texts_stay_together(spark):
    rng = random.Random(2)
    texts = {i: "é" * rng.randint(0, 300) for i in range(2000)}
    texts |= {5000 + i: "a" * 2000 for i in range(700)}  # outweighs several shards
    texts |= {9000: None, 9001: "", 9002: "b" * 20_000}
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], SCHEMA)
    found = sharding.balanced_shards(docs, 8).withColumnRenamed("size", "size_").toPandas()
    sums = check(found, texts, 8)
    assert sums.max() <= 1.01 * sums.min()
    small = found[found.doc_id < 5000]
    assert (small.groupby(small.doc_id.map(texts)).shard.nunique() == 1).all()
    assert found[found.doc_id.isin([9000, 9001])].shard.nunique() == 1


def test_few_rows_and_none(spark):
    docs = spark.createDataFrame([(1, "a", ""), (1, "a", ""), (2, None, "")], SCHEMA)
    assert sharding.balanced_shards(docs).count() == 3
    assert sharding.balanced_shards(docs.limit(0)).collect() == []
