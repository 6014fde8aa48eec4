"""Pack tokenised documents into training sequences: best-fit decreasing.

Documents are tokenised and cut into pieces of at most one sequence. Pieces are then
dealt into groups of bounded size, and each group is packed by itself: from the longest
piece to the shortest, every piece goes to the open sequence with the least room that
still holds it. A segment tree over the remaining capacities finds that sequence in
logarithmic time. A group leaves at most its last sequences part empty, so many groups
cost little; one task never holds more than a group.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import coded_words, free_name, slices, token_bytes, with_fields
from tessera.session import ship_python_code
from tessera.sinks.tables import stored

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
GROUP_PIECES = 100_000
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


# Arrow's split also takes these for white space; to the vocabulary they are none.
SEPARATORS = "[\x1c-\x1f]"
WORD = re.compile(r"(?:[^\s]|[\x1c-\x1f])+")
# Words of letters, in lower case but for the first one, and the marks that may follow them.
MARKS = r"[!-&(-/:-@\[-`{-~]+$"
PLAIN = r"^(?:[A-ZÀ-ÖØ-Þ][\p{Ll}\p{Lo}]*|[\p{Ll}\p{Lo}]+)(?:$|" + MARKS + ")"
# Words encoded at a time, and bytes of the texts taken at a time: they bound what a worker holds.
JOINED_WORDS = 20_000
TEXT_BYTES = 1 << 22


class WordTokenizer:
    """Token ids of texts.

    The vocabulary splits texts at white space before anything else, so a text's ids are its
    words' ids in a row. Each distinct word of a batch is encoded once, plain ones by a faster
    encoder with the same vocabulary, in which a blank stands for the end of a word. A test
    holds the ids against the library's own for whole texts.
    """

    def __init__(self, definition: str):
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        tokens = {token_bytes(token.removesuffix("</w>")) + b" " * token.endswith("</w>"): i
                  for token, i in json.loads(definition)["model"]["vocab"].items()}
        # A word's end joins its last byte before all else; then merges go by id.
        order = sorted(tokens, key=lambda t: (len(t) != 2 or t[1:] != b" ", tokens[t]))
        self.ids = np.array([tokens[t] for t in order], "<u4")
        self.last = np.array([len(t) > 1 and t.endswith(b" ") for t in order])
        self.plain = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks={t: i for i, t in enumerate(order)}, special_tokens={})

    def _word_ids(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has."""
        usual = pc.utf8_normalize(words, "NFC")
        plain = pc.match_substring_regex(usual, PLAIN)
        order = np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable")
        usual = usual.filter(plain)
        parts = 1 + pc.match_substring_regex(usual, MARKS).to_numpy(zero_copy_only=False)
        usual = pc.replace_substring_regex(pc.utf8_lower(usual), f"({MARKS})", r" \1")
        ids, ends, total = [], [], 0
        for at in range(0, len(usual), JOINED_WORDS):
            found = np.array(self.plain.encode_ordinary(" ".join(usual[at:at + JOINED_WORDS].to_pylist()) + " "))
            ids.append(self.ids[found])
            ends.append(np.flatnonzero(self.last[found]) + 1 + total)
            total += len(found)
        others = words.filter(pc.invert(plain))
        rest = [e.ids for at in range(0, len(others), JOINED_WORDS)
                for e in self.tokenizer.encode_batch_fast(others[at:at + JOINED_WORDS].to_pylist(), add_special_tokens=False)]
        ids.append(np.fromiter(chain.from_iterable(rest), "<u4"))
        counts = np.zeros(len(words), np.int64)
        if ends:
            counts[order[:len(usual)]] = np.diff(np.concatenate(ends)[np.cumsum(parts) - 1], prepend=0)
        counts[order[len(usual):]] = [len(x) for x in rest]
        # From the order of encoding back to the order of the words.
        starts = np.zeros(len(words), np.int64)
        starts[order] = np.cumsum(counts[order]) - counts[order]
        return _runs(np.concatenate(ids), starts, counts), counts

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids end."""
        if pc.any(pc.match_substring_regex(texts, SEPARATORS)).as_py():
            lists = pa.array([WORD.findall(t) for t in texts.to_pylist()], pa.list_(pa.string()))
        else:
            lists = pc.utf8_split_whitespace(texts)
        words, codes, ends = coded_words(lists)
        ids, counts = self._word_ids(words)
        each = counts[codes]
        return _runs(ids, (np.cumsum(counts) - counts)[codes], each), np.r_[0, np.cumsum(each)][ends]


def _runs(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` values from ``starts[i]`` on, for all i in a row."""
    at = np.repeat(starts - np.cumsum(counts) + counts, counts)
    at += np.arange(len(at))
    return values[at]


def tokenizer_definition(folder: str | None = None) -> str:
    """The word-level BPE vocabulary file, from ``folder`` or the folder in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def tokenised_pieces(documents: DataFrame, definition: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, and ``ids`` (binary) if asked for.

    Each document's ids end with an end-of-document id, so null and empty texts give a
    piece of length 1. Only documents longer than ``size`` are cut.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(definition)
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()][:5 + with_ids]
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:5 + with_ids]
        for whole in batches:
            for batch in slices(whole, 1, TEXT_BYTES):
                ids, ends = tokenizer.encode(pc.fill_null(batch.column(1), ""))
                data = np.insert(ids, ends, END_OF_DOCUMENT).astype("<u4").tobytes()
                rows, start = [], 0
                for doc_id, end in zip(batch.column(0).to_pylist(), (ends + np.arange(1, len(ends) + 1)).tolist(), strict=True):
                    for n, i in enumerate(range(start, end, size)):
                        piece = data[4 * i:4 * min(end, i + size)]
                        rows.append((doc_id, n, i - start, len(piece) // 4, zlib.crc32(piece), piece)[:5 + with_ids])
                    start = end
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    ship_python_code()
    return documents.select(F.col("doc_id").cast("bigint"), "text") \
        .mapInArrow(cut, PIECES + ", ids binary" * with_ids)


def best_fit(lengths: list[int], size: int) -> tuple[list[int], list[int]]:
    """Sequence number and offset of each piece, for lengths in falling order.

    Leaf c of the tree counts the open sequences with c tokens of room.
    """
    leaves = 1 << size.bit_length()
    tree, rooms = [0] * (2 * leaves), [[] for _ in range(size + 1)]
    bins, offsets, opened = [], [], 0

    def count(room: int, by: int) -> None:
        node = leaves + room
        while node:
            tree[node] += by
            node >>= 1

    for length in lengths:
        node = leaves + length
        while node > 1 and not tree[node]:  # up to the first subtree with room to the right
            while node & 1 and node > 1:
                node >>= 1
            node = node + 1 if node > 1 else node
        if node > 1:
            while node < leaves:
                node = 2 * node if tree[2 * node] else 2 * node + 1
            room = node - leaves
            sequence = rooms[room].pop()
            count(room, -1)
        else:
            room, sequence, opened = size, opened, opened + 1
        bins.append(sequence)
        offsets.append(size - room)
        if room > length:
            rooms[room - length].append(sequence)
            count(room - length, 1)
    return bins, offsets


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with sequence_id and offset: each sequence is gapless from 0 and at most ``size`` long.

    Needs the columns doc_id, piece and length, with lengths from 1 to ``size``; rows that
    repeat are packed as separate pieces. Rows are dealt into groups by their place in the
    table, so pass a stored one: a lost task then finds the same rows at the same places.
    """
    groups, name = max(1, -(-pieces.count() // group_pieces)), free_name(pieces, "pack_group")

    def place(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        bins, offsets = best_fit(group["length"].tolist(), size)
        return group.drop(columns=name).assign(
            sequence_id=np.array(bins, "int64") + (int(key[0]) << 40), offset=np.array(offsets, "int64"))

    ship_python_code()
    schema = with_fields(pieces.schema, "sequence_id bigint, offset bigint")
    spread = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))
    return pieces.withColumn(name, spread).groupBy(name).applyInPandas(place, schema)


def pack_documents(documents: DataFrame, definition: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise and pack whole documents: one row per piece with its place in a sequence."""
    return pack(stored(tokenised_pieces(documents, definition, size), "pieces"), size)
