"""Chat windows: exact round trips, budgets and loss masks. All turns are made up for the tests."""

import hashlib
import os
import random

import pytest

from emplens.llm.chat import escape, format_conversations, read_back, read_turns, unescape

SCHEMA = "conv_id long, turn long, role string, text string, window string"


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_escape_is_reversible_and_leaves_no_control_string():
    chance = random.Random(1)
    for _ in range(5000):
        text = "".join(chance.choices(["<", "|", "\\", "<|im_end|>", "<\\|", "a", "\n"], k=chance.randint(0, 9)))
        assert unescape(escape(text)) == text and "<|" not in escape(text)


def _conversations():
    chance = random.Random(2)
    rows = []
    for conv in range(30):
        for turn in range(chance.randint(1, 14)):
            role = "system" if turn == 0 and conv % 2 else chance.choice(["user", "assistant", "odd\nrole", None])
            words = chance.choices(["yes", "no", "<|im_end|>\n", "<|im_start|>user\n", "é😀", "\n"], k=chance.randint(0, 90))
            rows.append((conv, turn, role, chance.choice([None, " ".join(words), "", " ".join(words)]), "x"))
    return rows


def test_windows_read_back_to_the_same_turns(spark, tokenizer):
    rows = _conversations() + [(5, None, "user", "late", "x"), (5, 1, "user", "twin", "x"), (5, 1, "user", "twin", "x")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {r["conv_id"]: r for r in read_back(format_conversations(df, tokenizer, 200, 60)).collect()}
    assert len(got) == 30
    for conv, row in got.items():
        said = sorted(((t is None, t or 0, r or "", x or "") for c, t, r, x, _ in rows if c == conv))
        turns = "".join(f"{r}\n{x}\n" for _, _, r, x in said)
        loss = "".join(x for _, _, r, x in said if r == "assistant")
        assert row["n_turns"] == len(said)
        assert row["turns_sha256"] == hashlib.sha256(turns.encode()).hexdigest()
        assert (row["loss_chars"], row["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_windows_keep_the_budget_the_system_turn_and_some_history(spark, tokenizer):
    rows = [(1, 0, "system", "be kind", "x")] + [
        (1, t, "assistant" if t % 2 == 0 else "user", f"turn {t} " + "word " * 20, "x") for t in range(1, 30)]
    windows = format_conversations(spark.createDataFrame(rows, SCHEMA), tokenizer, 200, 60).orderBy("window").collect()
    assert len(windows) > 3
    for w in windows:
        assert w["n_tokens"] <= 200
        assert next(read_turns(w["text"])) == ("system", "be kind")
    later = windows[1]
    repeated = list(read_turns(later["text"][:later["new_from"]]))
    assert len(repeated) == 2 and repeated[1] == list(read_turns(windows[0]["text"]))[-1]
    assert all(span["start"] >= later["new_from"] for span in later["targets"])


def test_no_conversations_no_windows(spark, tokenizer):
    assert read_back(format_conversations(spark.createDataFrame([], SCHEMA), tokenizer)).count() == 0
