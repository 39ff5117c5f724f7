from __future__ import annotations

import hashlib
import random

from loglens.llm.chat import conversation_digests, format_conversations, read_turns, unescaped

SCHEMA = "conv_id long, turn long, role string, text string, window string"


def test_windows_give_back_every_turn_once(spark):
    random.seed(13)
    # Made-up turns full of control strings.
    parts = ["\\", "<turn", "</turn>", "\n", "some words, ", "<turn x>\n", "\n</turn>\n", "é🙂"]
    rows = []
    for conv in range(20):
        for turn in range(random.choice([1, 5, 70])):
            role = random.choice(["user", "assistant", "odd>\n\\n"]) if turn else "system"
            rows.append((conv, turn, role, "".join(random.choices(parts, k=random.randrange(12))), "clash"))
    rows += [(None, 1, "user", None, "clash"), (None, None, None, "x", "clash"), (99, 0, "assistant", "word " * 500, "clash")]
    windows = format_conversations(spark.createDataFrame(rows, SCHEMA), budget=120, history=40)
    got = {r.conv_id: r for r in conversation_digests(windows).collect()}
    for conv in {r[0] for r in rows}:
        turns = sorted((r[1] is not None, r[1], r[2] or "", r[3] or "") for r in rows if r[0] == conv)
        targets = "".join(t[3] for t in turns if t[2] == "assistant")
        row = got.pop(conv)
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{t[2]}\n{t[3]}\n" for t in turns).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(targets), hashlib.sha256(targets.encode()).hexdigest())
    assert not got


def test_long_conversations_keep_the_system_turn_and_some_history(spark):
    rows = [(1, 0, "system", "be kind", "")] + [(1, i, "assistant" if i % 2 == 0 else "user", f"turn {i} " * 4, "") for i in range(1, 40)]
    windows = format_conversations(spark.createDataFrame(rows, SCHEMA), budget=100, history=30).orderBy("window").collect()
    assert len(windows) > 4
    for window in windows[2:]:
        turns = read_turns(window.formatted)
        assert turns[0] == ("system", "be kind") and window.repeated >= 2
        targets = [unescaped(window.formatted[p.start : p.end]) for p in window.loss]
        assert targets == [text for role, text in turns[window.repeated :] if role == "assistant"]


def test_empty_table(spark):
    assert conversation_digests(format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
