"""Chat formatting: layouts, escaping and the loss mask."""

from __future__ import annotations

import hashlib
import random

from marketshock.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, formatted string, source struct<turns:int>"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_what_is_read_back_equals_the_turns(spark):
    # Made-up turns full of the template's own marks.
    marks = ["<turn", "</turn>", "\n", "<turn user>\n", "\\", "<\\turn", "<\\\\/turn>\n", "<", "/turn>", "é🙂", "$1", " ok"]
    rng = random.Random(4)
    rows = []
    for conv in range(150):
        for turn in range(rng.randint(1, 9)):
            text = None if rng.random() < 0.05 else "".join(rng.choices(marks, k=rng.randint(0, 12)))
            rows.append((conv, turn, rng.choice(["user", "assistant", "system", None, "a b>\n<turn"]), text, None, None))
    rng.shuffle(rows)
    found = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == 150
    for conv, r in found.items():
        turns = sorted((t[1], t[2] or "", t[3] or "") for t in rows if t[0] == conv)
        learned = "".join(text for _, role, text in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), sha("".join(f"{a}\n{b}\n" for _, a, b in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))
        assert r.formatted_chars > sum(len(text) for _, _, text in turns)


def test_template(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi"), (1, 1, "assistant", "</turn> yes")],
                                  "conv_id long, turn long, role string, text string")
    row = chat.format_conversations(turns).first()
    assert row.formatted == "<turn user>\nHi</turn>\n<turn assistant>\n<\\/turn> yes</turn>\n"
    (span,) = row.loss_spans
    assert row.formatted[span.start:span.start + span.length] == "<\\/turn> yes"


def test_layouts_in_tables_of_their_own_and_mixed(spark, scratch_dir):
    # Made-up exchanges, the same one in each layout.
    records = [
        '{"conv_id": 1, "messages": [{"role": "user", "content": "Q"}, {"role": "assistant", "content": "A"}]}',
        '{"conv_id": 2, "conversations": [{"from": "human", "value": "Q"}, {"from": "gpt", "value": "A"}]}',
        '{"conv_id": 3, "prompt": "Q", "response": "A", "score": 4}',
        '{"conv_id": 4, "instruction": "Q", "output": "A"}',
        '{"conv_id": 5, "instruction": "Q", "input": "", "output": "A", "meta": {"role": "x"}}',
    ]
    unknown = ['{"conv_id": 6, "question": "Q"}', '{"conv_id": 7, "prompt": "Q"}']
    expected = [(0, "user", "Q"), (1, "assistant", "A")]
    for k, lines in enumerate([[r] for r in records] + [records + unknown]):
        path = f"{scratch_dir}/records-{k}"
        spark.createDataFrame([(line,) for line in lines], "value string").write.text(path)
        turns = chat.canonical_turns(spark.read.json(path)).collect()
        ids = [k + 1] if len(lines) == 1 else [1, 2, 3, 4, 5]
        assert sorted(map(tuple, turns)) == [(i, *t) for i in ids for t in expected]


def test_odd_rows(spark):
    rows = [(1, None, None, None, None, None), (1, 1, "assistant", "same", None, None),
            (1, 1, "assistant", "same", None, None), (2, 0, "user", "long " * 40_000, None, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = {r.conv_id: r for r in chat.conversation_digests(table).collect()}
    assert (found[1].n_turns, found[1].loss_chars, found[2].loss_chars) == (3, 8, 0)
    assert chat.conversation_digests(table.limit(0)).collect() == []
