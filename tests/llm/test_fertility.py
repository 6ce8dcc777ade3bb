"""Quality rules from tokeniser fertility."""

from __future__ import annotations

import base64
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from marketshock.llm import fertility
from marketshock.llm.common import tokenizer_file

SCHEMA = "doc_id long, text string, kept string"


def plain_counts(text: str) -> dict:
    """The basic counts, word by word and window by window."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [words[k:k + 5] for k in range(len(words) - 4)]
    repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    lines = text.split("\n")
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)),
        "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_dup_lines": sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    }


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "c d", " ", "\n", "\t", "#", " é", " ", "a b a b a b", "\x1c"]),
                max_size=60).map("".join))
def test_basic_counts(text):
    assert fertility.basic_counts(text) == plain_counts(text)


def test_fluent_text_stays_and_noise_goes(spark):
    rng = random.Random(1)
    syllables = [a + b for a in "b c d f g l m n p r s t v".split() for b in "a e i o u an er in on".split()]
    fluent = [" ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))
              for n in (12, 30, 300, 5000)]
    fluent.append("Съешь же ещё этих мягких французских булок, да выпей чаю, а потом ложись спать.")
    noise = [None, "", "\n \n", "too few words", "again and again it says " * 50,
             " ".join(rng.choice("OX") * 3 + "!!" + rng.choice("OX") for _ in range(300)),
             " ".join(rng.choice(["Ж中", ""]) for _ in range(12))]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(fluent + noise)], SCHEMA)
    vocabulary = tokenizer_file(fertility.VOCABULARY)
    found = {r.doc_id: r for r in fertility.judge_documents(docs, vocabulary).collect()}
    assert [found[i].kept for i in range(len(found))] == [True] * len(fluent) + [False] * len(noise)
    assert found[0].script == "latin" and found[len(fluent) - 1].script == "cyrillic"
    kept = fertility.keep_fluent(docs, vocabulary)
    assert kept.columns == docs.columns and kept.count() == len(fluent)
    assert fertility.judge_documents(docs.limit(0), vocabulary).collect() == []


def test_bands_follow_the_documents_of_a_language(spark):
    rng = random.Random(7)
    endings = {"en": "a e i o u an er in on".split(), "fr": "é ai eau ou eux ion ez".split()}
    word = lambda lang: "".join(rng.choice("bcdfglmnprstv") + rng.choice(endings[lang]) for _ in range(rng.randint(1, 4)))
    text = lambda lang, words: " ".join(word(lang) for _ in range(words))
    rows = [(text(lang, rng.randint(60, 400)), lang) for lang in endings for _ in range(200)]
    # Junk made up for the test: random letters, encoded data and shouting.
    letters = "abcdefghijklmnopqrstuvwxyz"
    junk = [" ".join("".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(200)) for _ in range(8)]
    junk += ["\n".join(base64.b64encode(rng.randbytes(57)).decode() for _ in range(30)) for _ in range(8)]
    junk += [text("en", 200).upper() for _ in range(8)]
    copies = [rows[0]] * 500
    rows += [(noise, "en") for noise in junk] + copies
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string")
    vocabulary = tokenizer_file(fertility.VOCABULARY)
    kept = {r.doc_id for r in fertility.judge_documents(docs, vocabulary).where("kept").collect()}
    assert len(kept & set(range(400))) >= 380
    assert not kept & set(range(400, 424))
    assert {r.doc_id for r in fertility.keep_fluent(docs, vocabulary).collect()} == kept


def test_measures_of_a_known_split():
    import numpy as np

    found = fertility.fertility(np.array([5, 5, 7, 9]), 12, np.arange(10) == 9)
    assert found == {"chars_per_token": 3.0, "byte_share": 0.25, "token_entropy": 0.75}
