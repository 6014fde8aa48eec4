"""Format conversations for training, with a loss mask that follows token boundaries.

A conversation is rendered as one text. Turn markers are control strings; where a turn's
own text contains a control string or the escape sign, the sign is put in front, so the
text can be read back exactly. The rendered text is encoded once, with offsets, and the
sorted spans of assistant texts are intersected with the sorted token spans by binary
search. Markers are tokens of their own, so no token lies across a turn's border.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ship_python_code

# The template: a marker with the role, the text, and a closing marker.
OPEN, MIDDLE, CLOSE, ESCAPE = "[INST]", "[/INST]", "</s>", "\\"
CONTROLS = (OPEN, MIDDLE, CLOSE, "<|endoftext|>")
_ESCAPED = re.compile("|".join(map(re.escape, (*CONTROLS, ESCAPE))))
FORMATTED = ("conv_id bigint, formatted string, token_ids array<int>, loss_mask array<byte>, "
             "loss_spans array<array<int>>")


def escape(text: str) -> str:
    """Break every control string by an escape sign after its first character; double the sign itself."""
    return _ESCAPED.sub(lambda m: ESCAPE * 2 if m[0] == ESCAPE else m[0][0] + ESCAPE + m[0][1:], text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"\\(\\?)", r"\1", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """One text for (role, text) turns, and the spans of assistant texts that aren't empty."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{OPEN}{escape(role)}{MIDDLE}", escape(text)
        if role == "assistant" and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, CLOSE]
        at += len(head) + len(body) + len(CLOSE)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a rendered conversation."""
    return [(unescape(role), unescape(text)) for role, text in
            (turn[len(OPEN):].split(MIDDLE) for turn in formatted.split(CLOSE)[:-1])]


def mask_tokens(offsets: list[tuple[int, int]], spans: list[tuple[int, int]]) -> tuple[list[int], list[list[int]]]:
    """Which tokens lie in a span, and the merged character spans that those tokens cover."""
    starts, ends = [a for a, _ in offsets], [b for _, b in offsets]
    mask, covered = [0] * len(offsets), []
    for a, b in spans:
        first, last = bisect_right(ends, a), bisect_left(starts, b)
        if first < last:
            mask[first:last] = [1] * (last - first)
            covered.append([starts[first], ends[last - 1]])
    return mask, covered


def format_conversations(conversations: DataFrame, definition: str) -> DataFrame:
    """One row per conversation: conv_id, formatted, token_ids, loss_mask, loss_spans.

    Input rows are (conv_id, turn, role, text), in order of turn; ties go by role and
    text. Null roles and texts count as empty. Rows without a conv_id form one conversation. ``loss_spans`` are the
    character ranges under the mask, one for each assistant text that isn't empty.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import AddedToken, Tokenizer, processors

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)  # blanks belong to their tokens' spans
        tokenizer.add_special_tokens([AddedToken(c, normalized=False) for c in (OPEN, MIDDLE, CLOSE)])
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                drawn = [render([(t["role"] or "", t["text"] or "") for t in turns]) for turns in batch.column(1).to_pylist()]
                encoded = tokenizer.encode_batch([text for text, _ in drawn], add_special_tokens=False)
                masks = [mask_tokens(e.offsets, spans) for e, (_, spans) in zip(encoded, drawn, strict=True)]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array([text for text, _ in drawn], pa.string()),
                    pa.array([e.ids for e in encoded], pa.list_(pa.int32())),
                    pa.array([m for m, _ in masks], pa.list_(pa.int8())),
                    pa.array([c for _, c in masks], pa.list_(pa.list_(pa.int32())))],
                    names=["conv_id", "formatted", "token_ids", "loss_mask", "loss_spans"])

    ship_python_code()
    turns = conversations.select(F.col("conv_id").cast("bigint"), F.struct("turn", "role", "text").alias("turn")) \
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return turns.mapInArrow(encode, FORMATTED)


def tokenizer_definition(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary file, from ``folder`` or the folder in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations, for comparison with their source.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed for each
    turn), loss_chars and loss_sha256 (of all text under the loss mask, unescaped) and
    formatted_chars.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                turns = parse(text)
                loss = "".join(unescape(text[a:b]) for a, b in spans)
                rows.append((conv_id, len(turns), sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                             len(loss), sha256(loss.encode()).hexdigest(), len(text)))
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=[
                "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        read, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
              "formatted_chars bigint")
