"""Render conversations for training and mark the tokens that count for the loss.

A turn is written ``<|start|>role<|text|>text<|end|>``.  The three marks are tokens of
their own.  Whatever looks like a control string inside a role or text, of this template or
of other common ones, gets a backslash after its first character, and one more if it has
some already; removing one gives back the original.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
_CONTROL = r"\||/?s>|/?INST\]|</?SYS>"
_ESCAPE = re.compile(rf"([<\[])(\\*)(?={_CONTROL})")
_UNESCAPE = re.compile(rf"([<\[])\\(\\*)(?={_CONTROL})")
_TURN = re.compile(r"<\|start\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)

#: Turns are collected into one row until the row has this many characters.
PART_CHARS = 1 << 20
FORMATTED = """conv_id long, part long, n_turns long, formatted string, token_ids array<int>, token_starts array<int>,
    token_ends array<int>, loss_mask array<boolean>"""


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


def load_tokenizer(definition: str) -> tokenizers.Tokenizer:
    """A byte-level tokenizer that knows the template's marks and reports every character's offset."""
    tokenizer = tokenizers.Tokenizer.from_str(definition)
    tokenizer.post_processor = tokenizers.processors.ByteLevel(trim_offsets=False)
    tokenizer.add_special_tokens([START, TEXT, END])
    return tokenizer


def render(turns: list[tuple[str, str]], learned: str) -> tuple[str, np.ndarray]:
    """The formatted conversation, and the [start, end) spans of the texts of the role ``learned``."""
    pieces, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{TEXT}", escape(text)
        if role == learned and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        pieces += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(pieces), np.array(spans, dtype=np.int64).reshape(-1, 2)


def loss_mask(spans: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each token overlaps one of the sorted spans: the first span that ends after the token starts."""
    if not len(spans):
        return np.zeros(len(starts), dtype=bool)
    span = np.searchsorted(spans[:, 1], starts, side="right")
    return (span < len(spans)) & (ends > spans[np.minimum(span, len(spans) - 1), 0])


def format_conversations(turns: DataFrame, tokenizer_file: str, learned: str = "assistant",
                         part_chars: int = PART_CHARS) -> DataFrame:
    """Format and tokenize conversations (conv_id, turn, role, text).

    Returns one row per conversation: conv_id, part, n_turns, the formatted text, the tokens
    with their offsets in it, and the loss mask.  A conversation of more than ``part_chars``
    characters continues in further rows, numbered by ``part``; as a mark always ends a
    token, their tokens are those of the whole.  So a task streams through sorted rows and
    never holds a long conversation.

    Turns come by ``turn``, null first; equal ones by role and text, and repeated rows are
    repeated turns.  A null role or text counts as empty.  Other columns are ignored, and
    no rows give no rows.
    """
    with open(os.path.abspath(tokenizer_file), encoding="utf-8") as file:
        definition = file.read()

    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(definition)
        conversation, part, held, chars = None, 0, [], 0

        def row() -> pa.RecordBatch:
            text, spans = render(held, learned)
            tokens = tokenizer.encode(text, add_special_tokens=False)
            starts, ends = np.array(tokens.offsets, dtype=np.int32).reshape(-1, 2).T
            return pa.record_batch({
                "conv_id": pa.array([conversation], pa.int64()), "part": pa.array([part], pa.int64()),
                "n_turns": pa.array([len(held)], pa.int64()), "formatted": pa.array([text]),
                "token_ids": pa.array([tokens.ids], pa.list_(pa.int32())),
                "token_starts": pa.array([starts], pa.list_(pa.int32())),
                "token_ends": pa.array([ends], pa.list_(pa.int32())),
                "loss_mask": pa.array([loss_mask(spans, starts, ends)], pa.list_(pa.bool_()))})

        for batch in batches:
            for key, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if held and (key != conversation or chars >= part_chars):
                    yield row()
                    part, held, chars = (part + 1 if key == conversation else 0), [], 0
                conversation = key
                held.append((role or "", text or ""))
                chars += len(role or "") + len(text or "")
        if held:
            yield row()

    return (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(form, FORMATTED))


def read_back(formatted: DataFrame) -> DataFrame:
    """What the output of :func:`format_conversations` says, per conversation.

    conv_id, n_turns, turns_sha256 (over role and text of each turn, both with a line end), loss_chars and
    loss_sha256 (over the text under the loss mask), formatted_chars.  All come from the
    formatted text, the offsets and the mask, with escapes undone.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state = None, None

        def row() -> pa.RecordBatch:
            n, turns, chars, loss, length = state
            return pa.record_batch({"conv_id": pa.array([conversation], pa.int64()), "n_turns": [n],
                                    "turns_sha256": [turns.hexdigest()], "loss_chars": [chars],
                                    "loss_sha256": [loss.hexdigest()], "formatted_chars": [length]})

        for batch in batches:
            for r in range(batch.num_rows):
                key, text = batch["conv_id"][r].as_py(), batch["formatted"][r].as_py()
                if state is None or key != conversation:
                    if state is not None:
                        yield row()
                    conversation, state = key, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, body in _TURN.findall(text):
                    state[0] += 1
                    state[1].update(f"{unescape(role)}\n{unescape(body)}\n".encode())
                for start, end in masked_spans(*(batch[c][r].values.to_numpy(zero_copy_only=False) for c in (
                        "token_starts", "token_ends", "loss_mask"))):
                    learned = unescape(text[start:end])
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                state[4] += len(text)
        if state is not None:
            yield row()

    return (formatted.select("conv_id", "part", "formatted", "token_starts", "token_ends", "loss_mask")
            .repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(
                read, """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
                formatted_chars long"""))


def masked_spans(starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> list[tuple[int, int]]:
    """Character spans of the runs of tokens under the mask."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]])))
    return [(int(starts[a]), int(ends[b - 1])) for a, b in zip(edges[0::2], edges[1::2])]
