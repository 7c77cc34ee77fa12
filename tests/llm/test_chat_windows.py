"""Conversations read back as they were; all turns here are made up for the tests."""

import hashlib
import random

from lendlake.llm import chat_windows as chat


def test_escapes_are_reversible():
    pick = random.Random(1)
    for _ in range(2000):
        text = "".join(pick.choices(["<", "\\", "|", "n", "\n", chat.START, chat.END], k=pick.randint(0, 12)))
        assert chat.unescape(chat.escape(text)) == text and "<|" not in chat.escape(text)
        assert chat.unescape_role(chat.escape_role(text)) == text and "\n" not in chat.escape_role(text)


def test_windows_keep_the_budget_and_train_once():
    pick = random.Random(2)
    for _ in range(500):
        turns = [(pick.choice(["user", "assistant"]), "x" * pick.randint(0, 60)) for _ in range(pick.randint(0, 30))]
        if turns and pick.random() < 0.5:
            turns[0] = ("system", "y" * 20)
        back, loss = [], ""
        for held, repeated in chat.windows(iter(turns), len, 100):
            assert sum(len(t.text) + chat.MARK_TOKENS for t in held) <= 100 or len(held) - repeated == 1
            assert turns[0][0] != "system" or held[0].role == "system"
            text, starts, ends = chat.formatted_window(held, repeated)
            fresh, own = chat.read_window(text, repeated, starts, ends)
            back, loss = back + fresh, loss + own
        assert back == turns and loss == "".join(text for role, text in turns if role == "assistant")


def test_tables_round_trip(spark):
    rows = [(1, k, ("user", "assistant")[k % 2], f"{k} {chat.END}" * 40) for k in range(60)]
    rows += [(2, None, None, None), (2, 0, "assistant", ""), (None, 1, "user", "a"), (1, 3, "assistant", "tie")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, window string")
    windows = chat.formatted(table, budget=500)
    assert windows.where("window > 0").count() > 0
    got = {r.conv_id: r for r in chat.read_back(windows, hashlib.sha256).collect()}
    for conv_id in (1, 2, None):
        own = sorted(((r[1] is None, r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conv_id))
        text = "".join(f"{role}\n{body}\n" for _, _, role, body in own)
        loss = "".join(body for _, _, role, body in own if role == "assistant")
        assert got[conv_id].n_turns == len(own) and got[conv_id].loss_chars == len(loss)
        assert got[conv_id].turns_digest == hashlib.sha256(text.encode()).hexdigest()
        assert got[conv_id].loss_digest == hashlib.sha256(loss.encode()).hexdigest()
    assert chat.read_back(chat.formatted(table.limit(0)), hashlib.sha256).count() == 0
