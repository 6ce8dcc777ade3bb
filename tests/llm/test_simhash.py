"""SimHash near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import xxhash

from marketshock.llm import simhash

SCHEMA = "doc_id long, text string, lang string, fingerprint string"


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 4]).encode(), 42)
              for k in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int], distance: int) -> dict[int, int]:
    root = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= distance:
                    root[i] = root[j] = min(root[i], root[j])
    return root


def odd_and_similar_texts() -> list[str | None]:
    """Made-up documents: copies, edited copies, and texts without words."""
    rng = random.Random(5)
    texts: list[str | None] = [None, "", " \n\t", "one", "One", "ONE two", "É x y z w", " "]
    for _ in range(8):
        words = [rng.choice("abcdefghij") + str(rng.randrange(500)) for _ in range(300)]
        texts.append(" ".join(words))
        for edits in (0, 1, 2, 3, 6, 40):
            changed = list(words)
            for _ in range(edits):
                changed[rng.randrange(300)] = "edited"
            texts.append("\n".join(changed).upper())
    return texts


def test_components_equal_those_of_all_pairs(spark):
    texts = odd_and_similar_texts()
    docs = spark.createDataFrame([(3 * i + 1, t, None, "clash") for i, t in enumerate(texts)], SCHEMA)
    prints = {3 * i + 1: plain_fingerprint(t) for i, t in enumerate(texts)}
    for distance in (0, 1, 4, 9):
        found = simhash.near_duplicates(docs, max_distance=distance).collect()
        roots = plain_components(prints, distance)
        assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found} == {
            i: (prints[i], roots[i]) for i in prints}
        assert len(found) == len(texts)
    assert len(set(roots.values())) < len(roots)


def test_links_at_the_limit_are_found(spark):
    rng = random.Random(1)
    nodes = []
    for i in range(0, 400, 2):
        base = rng.getrandbits(64)
        flipped = base
        for bit in rng.sample(range(64), 4 if i % 4 else 5):
            flipped ^= 1 << bit
        nodes += [(i, base), (i + 1, flipped)]
    signed = [(i, f - 2**64 if f >> 63 else f) for i, f in nodes]
    df = spark.createDataFrame(signed, "node long, fingerprint long")
    found = {(r.u, r.v) for r in simhash.near_pairs(df, 4).collect()}
    assert found == {(i + 1, i) for i in range(0, 400, 2) if i % 4}


def test_one_document_of_each_component_stays(spark):
    docs = spark.createDataFrame(
        [(5, "a b c d e", None, "x"), (2, "A B C D E", "en", None), (9, "something else entirely here", None, None)],
        SCHEMA)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 9]


def test_repeated_and_missing_ids(spark):
    # Document 5 comes with two texts, one of them a copy of document 3; made up for the test.
    docs = spark.createDataFrame(
        [(5, "a text of its own", None, None), (5, "a b c d e", None, None), (3, "a b c d e", None, None),
         (3, "a b c d e", None, None), (None, "a b c d e", None, None)],
        SCHEMA.replace("fingerprint", "text_hash"))
    kept = [(r.doc_id, r.text) for r in simhash.keep_one_of_each(docs).collect()]
    assert sorted(kept, key=str) == [(3, "a b c d e"), (3, "a b c d e"), (5, "a text of its own"), (None, "a b c d e")]


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
