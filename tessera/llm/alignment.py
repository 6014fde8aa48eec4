"""Align the tokens of two tokenizers by the bytes that they cover.

The first tokenizer is a byte-level BPE, the second a piece vocabulary with byte fallback,
which puts a space in front of a text; the first gets the same space. Each token start
finds the other side's token that covers it, by an as-of join per document. Of two tokens
that overlap, the one that starts later begins inside the other, so both directions
together give every overlap. Where tokens of both sides end at the same byte, a group ends:
the smallest stretches that both sides cut out alike.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import join_counted, token_bytes
from tessera.session import ship_python_code
from tessera.sinks.tables import stored

# How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BATCH_TEXTS = 200


def byte_tokens(definition: str) -> dict[bytes, int]:
    """The tokens of a byte-level vocabulary as bytes, with their ids; special tokens are left out."""
    content = json.loads(definition)
    special = {t["content"] for t in content["added_tokens"]}
    return {token_bytes(token): i for token, i in content["model"]["vocab"].items() if token not in special}


class Aligner:
    """Encodes texts with both tokenizers and relates their tokens."""

    def __init__(self, definition: str, model: bytes):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        ranks = byte_tokens(definition)
        self.first = tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = SentencePieceProcessor(model_proto=model)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.sizes = [np.array([len(t) for t in tokens]) for tokens in (self.bytes_a, self.bytes_b)]
        # Every id as text, with what follows it inside a group and at the end of its side.
        self.written = np.array([f"{i}{end}" for tokens, last in ((self.bytes_a, "|"), (self.bytes_b, ";"))
                                 for end in (",", last) for i in range(len(tokens))], object)

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Both sides' ids; none if the text is empty or a side's tokens are not the text's bytes."""
        if text:
            a, b, whole = self.first.encode_ordinary(" " + text), self.second.encode(text), (" " + text).encode()
            if b"".join(map(self.bytes_a.__getitem__, a)) == whole == b"".join(map(self.bytes_b.__getitem__, b)):
                return a, b
        return [], []

    def __call__(self, texts: list[str | None]) -> list[pa.Array]:
        """For each text: numbers of tokens on both sides and of groups, the groups as text, and the links."""
        both = [self.encode(t) for t in texts]
        counts = [np.array([len(ids[side]) for ids in both]) for side in (0, 1)]
        ids = [np.fromiter(chain.from_iterable(x[side] for x in both), np.int64) for side in (0, 1)]
        # Texts lie end to end, so positions rise over the whole batch.
        ends = [np.cumsum(size[i]) for size, i in zip(self.sizes, ids, strict=True)]
        a, b = (pd.DataFrame({"document": np.repeat(np.arange(len(texts)), n), "start": end - size[i], "id": i})
                for n, end, size, i in zip(counts, ends, self.sizes, ids, strict=True))
        at_a = pd.merge_asof(a, b, on="start", by="document", suffixes=("_a", "_b"))
        at_b = pd.merge_asof(b, a.assign(first=a["start"]), on="start", by="document", suffixes=("_b", "_a"))
        at_b = at_b[at_b["first"] != at_b["start"]]  # equal starts are in the other direction already
        links = pd.concat([at_a, at_b]).sort_values("document", kind="stable")
        code = links["id_a"].to_numpy(np.int64) * len(self.bytes_b) + links["id_b"].to_numpy(np.int64)

        shared = ends[0][np.isin(ends[0], ends[1], assume_unique=True)]
        group_a, group_b = (np.searchsorted(shared, e) for e in ends)
        written = np.empty(len(a) + len(b), object)
        last_a, last_b = (np.diff(g, append=-1) != 0 for g in (group_a, group_b))
        written[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = self.written[ids[0] + last_a * len(self.bytes_a)]
        written[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = \
            self.written[2 * len(self.bytes_a) + ids[1] + last_b * len(self.bytes_b)]
        cuts = np.r_[0, np.cumsum(counts[0] + counts[1])].tolist()
        groups = np.bincount(a["document"].to_numpy()[np.isin(ends[0], shared, assume_unique=True)], minlength=len(texts))
        offsets = np.r_[0, np.cumsum(np.bincount(links["document"], minlength=len(texts)))]
        return [pa.array(counts[0], pa.int64()), pa.array(counts[1], pa.int64()), pa.array(groups, pa.int64()),
                pa.array(["".join(written[i:j].tolist())[:-1] for i, j in zip(cuts[:-1], cuts[1:], strict=True)], pa.string()),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(code, pa.int64()))]


def tokenizer_files(folder: str | None = None) -> tuple[str, bytes]:
    """The byte-level vocabulary and the piece model, from ``folder`` or the folder in TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as first, \
            open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as second:
        return first.read(), second.read()


def piece_count(model: bytes) -> int:
    """The size of a piece vocabulary."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model).get_piece_size()


def align(documents: DataFrame, definition: str, model: bytes) -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, groups and links.

    ``groups`` lists the token ids of both sides, ``a1,a2|b1;a3|b2,b3``. ``links`` has a
    number for each pair of tokens that overlap: the first one's id times the size of the
    second vocabulary, plus the second one's id. Null and empty texts have no tokens, nor
    have texts whose bytes a tokenizer does not keep; rows that repeat stay apart.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(definition, model)
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH_TEXTS):
                batch = whole.slice(at, BATCH_TEXTS)
                yield pa.RecordBatch.from_arrays([batch.column(0), *aligner(batch.column(1).to_pylist())],
                                                 names=["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    ship_python_code()
    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, links array<bigint>")


def count_links(aligned: DataFrame, second_size: int) -> DataFrame:
    """``aligned`` with n_links, n_best and count_sum in place of ``links``.

    A link counts as often as its two ids are linked in all documents. ``n_best`` counts the
    links whose first id is the one linked most often with their second id, ties included;
    ``count_sum`` adds up the counts. ``second_size`` is the size of the second vocabulary.
    """
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = aligned.select("row", F.explode("links").alias("link"))
    counts = stored(links.groupBy("link").agg(F.count("*").alias("n")), "link-counts")
    second = F.pmod("link", F.lit(second_size)).alias("second")
    most = counts.groupBy(second).agg(F.max("n").alias("most"))  # at most a row per id of the vocabulary
    lookup = counts.withColumn("second", second).join(F.broadcast(most), "second") \
        .select("link", "n", (F.col("n") == F.col("most")).alias("best"))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    scored = join_counted(links, lookup, "link", "n", total).groupBy("row") \
        .agg(F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum"))
    return aligned.withColumn("n_links", F.size("links").cast("bigint")).drop("links").join(scored, "row", "left") \
        .drop("row").fillna(0, ["n_best", "count_sum"])
