"""Chat formatting at token level.

A conversation becomes ``start role sep text end`` per turn, where the three marks are reserved token ids that
no text can produce: each segment is encoded by itself as ordinary text, and the reserved ids are spliced in
between.  Strings in a text that look like control marks (of this or another common template) are escaped
reversibly, so the formatted text is unambiguous too.  The loss mask covers exactly the assistant's texts.

The result has one row per turn with its position in the conversation's token sequence, so a conversation of any
length is never held in one place.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Control strings of common chat templates; each gets a backslash after its first character inside texts.
CONTROL = [START, SEP, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
_ESCAPE = re.compile("|".join(rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in CONTROL))
_UNESCAPE = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in CONTROL))

_LONG_SPACE = re.compile(r"\s{10000}")


def escape(text: str) -> str:
    """``text`` without control strings; ``unescape`` restores it exactly."""
    return _ESCAPE.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub("", text)


def encode(coder: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of ``text`` as ordinary text; very long white space, which the tokenizer can't match, is cut in pieces."""
    cuts = [0, *(found.end() for found in _LONG_SPACE.finditer(text)), len(text)]
    return [i for a, b in pairwise(cuts) for i in coder.encode_ordinary(text[a:b])]


@dataclass
class Encoder:
    """A byte-level BPE vocabulary (contents of a rank file) with three reserved ids above it."""

    rank_file: bytes

    @classmethod
    def from_file(cls, path: str | None = None) -> Encoder:
        """Read ``path``, by default ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR."""
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
            return cls(f.read())

    def load(self) -> tiktoken.Encoding:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, self.rank_file.splitlines())}
        top = max(ranks.values()) + 1
        return tiktoken.Encoding("chat", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                 special_tokens={START: top, SEP: top + 1, END: top + 2})


TURN_SCHEMA = ("conv_id long, turn long, role string, formatted string, token_ids array<int>, loss_mask array<tinyint>")


def format_turns(conversations: DataFrame, encoder: Encoder) -> DataFrame:
    """One row per turn: formatted text, token ids, loss mask (0/1) and ``first_token``.

    ``first_token`` is the turn's place in its conversation's token sequence: the running sum of the lengths
    before it, by turn (nulls first), role and text.  A null role or text is empty; repeated rows are turns of
    their own; rows with a null ``conv_id`` form one conversation.
    """

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder.load()
        start, sep, end = (coder.encode_single_token(mark) for mark in (START, SEP, END))
        for batch in batches:
            roles = ["" if r is None else r for r in batch.column("role").to_pylist()]
            texts = [escape("" if t is None else t) for t in batch.column("text").to_pylist()]
            heads = [escape(r) for r in roles]
            ids, masks = [], []
            for role, head, text in zip(roles, heads, texts, strict=True):
                segments = [[start], encode(coder, head), [sep], encode(coder, text), [end]]
                edges = np.cumsum([len(s) for s in segments])
                step = np.zeros(edges[-1] + 1, np.int8)
                step[edges[2]] += role == "assistant"
                step[edges[3]] -= role == "assistant"
                ids.append(np.concatenate(segments).astype(np.int32))
                masks.append(np.cumsum(step[:-1], dtype=np.int8))
            formatted = [f"{START}{h}{SEP}{t}{END}" for h, t in zip(heads, texts, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), pa.array(roles, pa.string()),
                 pa.array(formatted, pa.string()), pa.array(ids, pa.list_(pa.int32())),
                 pa.array(masks, pa.list_(pa.int8()))],
                ["conv_id", "turn", "role", "formatted", "token_ids", "loss_mask"])

    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "formatted").rowsBetween(Window.unboundedPreceding, -1)
    return rows.mapInArrow(assemble, TURN_SCHEMA).withColumn(
        "first_token", F.coalesce(F.sum(F.size("token_ids")).over(before), F.lit(0)))


class _Digest:
    """What one conversation's tokens say, fed turn by turn."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.text, self.loss = hashlib.sha256(), hashlib.sha256()

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.text.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars)


def read_back(turns: DataFrame, encoder: Encoder) -> DataFrame:
    """Decode formatted turns and summarise each conversation, to prove that nothing was lost.

    ``turns_sha256`` covers role, newline, text, newline per turn; ``loss_sha256`` the text under the mask.
    Turns stream through their task in order, so memory doesn't grow with a conversation.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kinds[k]) for k in range(6)], names)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, now = encoder.load(), None
        start, sep, end = (coder.encode_single_token(mark) for mark in (START, SEP, END))

        def text_of(ids: np.ndarray) -> str:
            return unescape(coder.decode_bytes(ids.tolist()).decode())

        for batch in batches:
            done = []
            for conv_id, ids, mask in zip(*(batch.column(c) for c in ("conv_id", "token_ids", "loss_mask")), strict=True):
                key, ids, mask = conv_id.as_py(), ids.values.to_numpy(), mask.values.to_numpy()
                if now is None or now.conv_id != key:
                    done += [now.row()] if now else []
                    now = _Digest(key)
                cut = int(np.flatnonzero(ids == sep)[0])
                if ids[0] != start or ids[-1] != end:
                    raise ValueError(f"a turn of conversation {key} lacks its marks")
                now.text.update(f"{text_of(ids[1:cut])}\n{text_of(ids[cut + 1:-1])}\n".encode())
                loss = text_of(ids[mask == 1])
                now.loss.update(loss.encode())
                now.turns, now.loss_chars = now.turns + 1, now.loss_chars + len(loss)
                now.chars += len(coder.decode_bytes(ids.tolist()).decode())
            yield batch_of(done)
        if now:
            yield batch_of([now.row()])

    return (turns.select("conv_id", "first_token", "token_ids", "loss_mask")
            .repartition("conv_id").sortWithinPartitions("conv_id", "first_token")
            .mapInArrow(summarise, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                   "loss_sha256 string, formatted_chars long"))
