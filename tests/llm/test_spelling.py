"""Spelling variants against a comparison of all words, and the counting of words."""

from __future__ import annotations

import re
import zlib

import pytest

from marketshock.llm import spelling

# Made-up words: variants, repeated letters, accents, chains of forms, very long words.
WORDS = {"market": 40, "markets": 12, "markat": 5, "arket": 3, "marrket": 3, "aaaaa": 9, "aaaaaa": 4, "aaaaaaa": 3,
         "élever": 8, "élevér": 3, "elever": 4, "priced": 20, "prices": 20, "pricez": 9, "pricezz": 4, "zzzzz": 3,
         "ab" * 30_000: 9, "ab" * 30_000 + "b": 3, "ab" * 20_000 + "x" + "ab" * 10_000: 4}


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[start:] == b[start + 1:] or (len(a) == len(b) and a[start + 1:] == b[start + 1:]))


def expected(words: dict[str, int]) -> set[tuple]:
    rows = {}
    for word, n in words.items():
        near = sorted((w for w in words if one_edit_apart(word, w)), key=lambda w: (-words[w], w))
        form = near[0] if near and words[near[0]] >= 2 * n else None
        rows[word] = (form, n, len(near), words.get(form))

    def root(word: str) -> str:
        return root(rows[word][0]) if rows[word][0] else word

    return {(w, form, root(w), n, near, form_n) for w, (form, n, near, form_n) in rows.items()}


@pytest.mark.parametrize("group_size", [20_000, 2])
def test_forms_and_roots_equal_those_of_all_pairs(spark, monkeypatch, group_size):
    monkeypatch.setattr(spelling, "WORDS_IN_GROUP", group_size)  # small: large groups are divided
    words = spark.createDataFrame(list(WORDS.items()), "word string, n long")
    found = [tuple(r) for r in spelling.variant_groups(words).collect()]
    assert len(found) == len(WORDS)
    assert set(found) == expected(WORDS)


def test_automaton_accepts_each_pair_once():
    words = ["banana", "bananas", "banna", "bandana", "b", "", "aa", "aaa"]
    pairs = [tuple(sorted(p)) for p in spelling.Acceptor(words).one_edit_pairs()]
    assert sorted(pairs) == sorted((a, b) for a in words for b in words if a < b and one_edit_apart(a, b))


def test_pairs_of_both_directions_come_from_one_composition(spark, capsys):
    pairs = spelling.near_pairs(spark.createDataFrame([("market",), ("markets",), ("marked",)], "word string"))
    pairs.explain()
    assert capsys.readouterr().out.count("FlatMapGroupsInArrow") == 1
    assert sorted(map(tuple, pairs.collect())) == [("marked", "market"), ("market", "marked"), ("market", "markets"),
                                                   ("markets", "market")]


def test_runs_hold_latin_letters_only():
    text = "".join(map(chr, range(0x250))) + "Ünter×All İst\u0130K\u212ak 中文e\u0301a\U0001F600b"  # made up for this test
    expected = ["".join(c.lower() if c.isascii() else c for c in run) for run in re.findall("[A-Za-z\u00C0-\u00FF]+", text)]
    assert [run.decode("latin-1") for run in spelling.letter_runs(text)] == expected


def test_words_are_counted_with_their_typos(spark):
    docs = [(i, "Market MARKET, market's École") for i in range(400)] + [(900, None), (901, ""), (5, "market")]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as word", "1 as n")
    counts = dict(tuple(r) for r in spelling.count_words(table).collect())
    lost = [zlib.crc32(f"{i}:market".encode()) for i in range(400)]
    lost = [h % 6 for h in lost if h % 97 == 0]
    assert lost
    assert counts["market"] == 3 * (400 - len(lost)) + 1
    assert "École" in counts and "école" not in counts


def test_no_documents_give_no_words(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.variant_groups(spelling.count_words(empty)).count() == 0


def test_registered_job_covers_the_table(spark, odd):
    result = spelling.document_spellings(spark, odd)
    assert result.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert result.where("n < 3 or length(word) < 5").count() == 0
    assert result.where("form is not null and form_n < 2 * n").count() == 0
