"""Conversations as training text: one string, its tokens and a loss mask."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, processors

# One turn is TURN role TEXT text END. The marks are tokens of their own, so no
# token reaches across the border of a text.
TURN, TEXT, END = MARKS = ("<|turn|>", "<|text|>", "<|end|>")
LEARNT_ROLE = "assistant"

_OPENING = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.S)


def escape(text: str) -> str:
    r"""Keep text from looking like a mark: `<|` becomes `<\|`, `<\|` becomes `<\\|`, and so on."""
    return _OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the spans of the texts to learn, in characters."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == LEARNT_ROLE and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += (head, body, END)
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation: the reverse of `render`."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer with the marks added as special tokens and offsets that leave out no character."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens([AddedToken(m, special=True, normalized=False) for m in MARKS])
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


def loss_mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """1 for the tokens inside the spans; both are sorted, so a binary search finds each span's tokens."""
    mask = np.zeros(len(offsets), np.int8)
    for start, stop in spans:
        first = np.searchsorted(offsets[:, 0], start)
        mask[first:np.searchsorted(offsets[:, 1], stop, "right")] = 1
    return mask


def formatted(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """Format, encode and mask every conversation.

    `turns` has conv_id, turn, role and text, one row a turn. Turns are ordered
    by turn, then role and text; null roles and texts count as empty, repeated
    rows stay, and rows without conv_id form one conversation. Other columns are
    ignored. `tokenizer_path` names a byte-level tokenizer definition, read once
    where the job is started.

    Returns conv_id, n_turns, formatted (string), ids (array of int) and mask
    (array of tinyint, 1 for tokens of the assistant's texts). The mask covers
    exactly these texts, without the marks around them.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = turns.sparkSession.sparkContext.broadcast(f.read())
    empty = F.lit("")
    conversations = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")))).alias("turns"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(definition.value)
        for frame in frames:
            rendered = [render([(t["role"], t["text"]) for t in turns]) for turns in frame["turns"]]
            ids, masks = [], []
            for text, spans in rendered:       # one at a time: offsets take far more memory than text
                done = tokenizer.encode(text)
                ids.append(np.array(done.ids, np.int32))
                masks.append(loss_mask(np.array(done.offsets, np.int64).reshape(-1, 2), spans))
            yield pd.DataFrame({"conv_id": frame["conv_id"], "n_turns": [len(t) for t in frame["turns"]],
                                "formatted": [text for text, _ in rendered], "ids": ids, "mask": masks})

    return conversations.mapInPandas(
        run, "conv_id long, n_turns long, formatted string, ids array<int>, mask array<tinyint>")


def learnt_texts(ids: np.ndarray, mask: np.ndarray, tokenizer: Tokenizer) -> list[str]:
    """The texts under the mask, one per run of masked tokens, decoded and unescaped."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask, [0]])))
    runs = [ids[a:b].tolist() for a, b in zip(edges[::2], edges[1::2])]
    return [unescape(tokenizer.decode(r, skip_special_tokens=False)) for r in runs]
