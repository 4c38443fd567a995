"""Formatting conversations as training windows of a limited number of tokens.

Running sums of the turns' token counts decide where a window ends, always between turns.
A later window repeats the system turn and as much of the latest history as a share of the
budget allows. Repeated turns are context only: each assistant text is a training target
once, in the window where its turn is new. Control strings inside texts are escaped so that
they can neither open nor close a turn, and the escape can be undone exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emplens.llm.encoding import text_encoder
from emplens.llm.tables import with_package

WINDOW_TOKENS = 1024
HISTORY_TOKENS = 256

OPEN, CLOSE, LINE_BREAK = "<|im_start|>", "<|im_end|>", "<|line|>"
_TURN = re.compile(re.escape(OPEN) + "(.*?)\n(.*?)" + re.escape(CLOSE) + "\n", re.DOTALL)
_WINDOW_SCHEMA = pa.schema([
    ("conv_id", pa.int64()), ("window", pa.int32()), ("text", pa.string()), ("new_from", pa.int64()),
    ("targets", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("n_tokens", pa.int64())])
_WINDOW_COLUMNS = ("conv_id bigint, window int, text string, new_from bigint, "
                   "targets array<struct<start:bigint,end:bigint>>, n_tokens bigint")


def escape(text: str) -> str:
    """Put one more backslash between ``<`` and ``|`` wherever only backslashes stand there."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def format_turn(role: str, text: str) -> tuple[str, int]:
    """The marked turn, and where its text starts."""
    head = f"{OPEN}{escape(role).replace(chr(10), LINE_BREAK)}\n"
    return f"{head}{escape(text)}{CLOSE}\n", len(head)


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn in formatted text."""
    for role, body in _TURN.findall(text):
        yield unescape(role.replace(LINE_BREAK, "\n")), unescape(body)


def _windows(turns: Iterator[tuple[str, str]], count, budget: int, history_budget: int) -> Iterator[dict]:
    """Cut one conversation; only the current window, the system turn and recent history are held."""
    system, history, fresh, targets = ("", 0), deque(), [], []
    fresh_chars = 0
    total = window_start = 0  # running sums of turn tokens

    def context() -> list[tuple[str, int]]:
        return ([system] if window_start else []) + list(history)

    def finish() -> dict:
        shown = "".join(text for text, _ in context())
        return {"text": shown + "".join(fresh), "new_from": len(shown),
                "targets": [{"start": len(shown) + start, "end": len(shown) + end} for start, end in targets],
                "n_tokens": total - window_start + sum(tokens for _, tokens in context())}

    recent: deque = deque()
    for place, (role, text) in enumerate(turns):
        formatted, text_start = format_turn(role, text)
        tokens = count(formatted)
        if fresh and total + tokens - window_start + sum(n for _, n in context()) > budget:
            yield finish()
            history, fresh, targets, fresh_chars, window_start = deque(recent), [], [], 0, total
            # History makes way for a new turn that needs the room.
            while history and sum(n for _, n in context()) + tokens > budget:
                history.popleft()
        if role == "assistant":
            targets.append((fresh_chars + text_start, fresh_chars + len(formatted) - len(CLOSE) - 1))
        fresh.append(formatted)
        fresh_chars += len(formatted)
        total += tokens
        if role == "system" and place == 0:
            system = formatted, tokens
        else:
            recent.append((formatted, tokens))
            while recent and sum(n for _, n in recent) > history_budget:
                recent.popleft()
    yield finish()


def format_conversations(turns: DataFrame, tokenizer: str, budget: int = WINDOW_TOKENS,
                         history_budget: int = HISTORY_TOKENS) -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``) as training windows.

    Returns one row per window: ``conv_id``, ``window`` from 0, ``text``, ``new_from`` (where its new turns
    begin), ``targets`` (spans under the loss mask) and ``n_tokens``. Places count code points. Windows
    come sorted within partitions. A window exceeds ``budget`` only when a single turn (with the system
    turn) does. Rows go by turn, missing turns last, ties by role and text; null roles and
    texts count as empty, repeated rows stay, and an empty table gives no windows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        done, size = [], 0
        for conv_id, turns in groupby(rows, key=lambda row: row[0]):
            said = ((role, text) for _, role, text in turns)
            for number, window in enumerate(_windows(said, lambda t: len(encoder.encode(t)) // 4, budget, history_budget)):
                done.append({"conv_id": conv_id, "window": number} | window)
                size += len(window["text"])
                if size > 4_000_000:
                    yield pa.RecordBatch.from_pylist(done, schema=_WINDOW_SCHEMA)
                    done, size = [], 0
        if done:
            yield pa.RecordBatch.from_pylist(done, schema=_WINDOW_SCHEMA)

    ordered = (with_package(turns)
               .select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "text")
               .select("conv_id", "role", "text"))
    return ordered.mapInArrow(run, _WINDOW_COLUMNS)


def read_back(windows: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest them.

    ``windows`` must be as ``format_conversations`` returns it, each conversation's windows in order in one
    partition. Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line break, text and line break of
    each turn), ``loss_chars`` and ``loss_sha256`` (of all text under the loss mask, unescaped), and
    ``formatted_chars`` of all windows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        done = []
        for conv_id, windows in groupby(rows, key=lambda row: row[0]):
            turns_hash, loss_hash, n_turns, loss_chars, formatted_chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, text, new_from, targets in windows:
                formatted_chars += len(text)
                for role, said in read_turns(text[new_from:]):
                    n_turns += 1
                    turns_hash.update(f"{role}\n{said}\n".encode())
                for span in targets:
                    target = unescape(text[span["start"]:span["end"]])
                    loss_chars += len(target)
                    loss_hash.update(target.encode())
            done.append((conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars))
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], names=[
                "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return windows.select("conv_id", "text", "new_from", "targets").mapInArrow(
        run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
