"""Language identification by unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary. A word's
probability is the sum over all ways to cut it into pieces, found by a forward pass over
its characters; a text's is the product over its words. Piece probabilities are fitted
by expectation-maximisation on word counts of labelled documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import coded_words, slices, with_fields
from tessera.session import ship_python_code

TRAINING_DOCUMENTS = 4000
TRAINING_WORDS = 30_000
LONGEST_WORD = 24
ROUNDS = 4
SCORED_WORDS = 20_000
UNKNOWN = "und"
_BASE = np.uint64(0x9E3779B97F4A7C15)


def vocabulary(folder: str | None = None) -> list[str]:
    """Lower-case letter pieces of the 32k vocabulary in ``folder`` or TOKENIZER_DIR; ``▁`` begins a word."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p.replace("▁", "", 1).isalpha())


class Segmentations:
    """Forward and backward passes over all segmentations of many words at once."""

    def __init__(self, pieces: list[str]):
        # Every beginning of a piece has a key, so that a search ends where no piece goes on.
        numbers: dict[int, int] = {}
        for number, piece in enumerate(pieces):
            value = 0
            for c in piece:
                value = (value * int(_BASE) + ord(c) + 1) & 0xFFFFFFFFFFFFFFFF
                numbers.setdefault(value, -1)
            numbers[value] = number
        self.keys = np.array(sorted(numbers), np.uint64)
        self.numbers = np.array([numbers[int(k)] for k in self.keys])
        self.unknown = len(pieces)  # stands for any single character without a piece of its own

    def edges(self, words: list[str]) -> tuple[np.ndarray, list[list[tuple[int, np.ndarray, np.ndarray]]]]:
        """Word lengths, and for each end position the (start, word numbers, piece numbers) that end there."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        width = int(lengths.max())
        letters = np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width).astype(np.uint64)
        ending: list[list] = [[] for _ in range(width + 1)]
        for start in range(width):
            rows = np.flatnonzero(lengths > start)
            value = np.zeros(len(rows), np.uint64)
            for end in range(start + 1, width + 1):
                value = value * _BASE + letters[rows, end - 1] + np.uint64(1)
                at = np.minimum(np.searchsorted(self.keys, value), len(self.keys) - 1)
                begun = self.keys[at] == value
                piece = np.where(begun, self.numbers[at], -1)
                if end == start + 1:
                    ending[end].append((start, rows, np.where(piece < 0, self.unknown, piece)))
                else:
                    ending[end].append((start, rows[piece >= 0], piece[piece >= 0]))
                begun &= lengths[rows] > end
                rows, value = rows[begun], value[begun]
                if not len(rows):
                    break
        return lengths, ending

    def forward(self, words: list[str], chances: np.ndarray) -> np.ndarray:
        """Log-probability of each word (rows) in each language (columns)."""
        lengths, ending = self.edges(words)
        alpha = np.zeros((len(ending), len(words), chances.shape[1]))
        alpha[0] = 1
        for end, edges in enumerate(ending):
            for start, rows, piece in edges:
                alpha[end, rows] += alpha[start, rows] * chances[piece]
        return np.log(np.maximum(alpha[lengths, np.arange(len(words))], 1e-300))

    def expected_counts(self, words: list[str], counts: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """How often each piece is expected in ``words``, for one language's chances."""
        lengths, ending = self.edges(words)
        n = np.arange(len(words))
        alpha, beta = np.zeros((2, len(ending), len(words)))
        alpha[0] = 1
        beta[lengths, n] = 1
        for end, edges in enumerate(ending):
            for start, rows, piece in edges:
                alpha[end, rows] += alpha[start, rows] * chances[piece]
        for end in range(len(ending) - 1, 0, -1):
            for start, rows, piece in ending[end]:
                beta[start, rows] += beta[end, rows] * chances[piece]
        scale = counts / np.maximum(beta[0], 1e-300)
        total = np.zeros(len(chances))
        for end, edges in enumerate(ending):
            for start, rows, piece in edges:
                share = alpha[start, rows] * chances[piece] * beta[end, rows] * scale[rows]
                total += np.bincount(piece, share, len(chances))
        return total


def letter_runs(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """`coded_words` for the runs of letters of some texts, in lower case."""
    return coded_words(pc.utf8_split_whitespace(pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"\P{L}+", " ")))


def cut_word(word: str) -> list[str]:
    """A word as the passes take it: with a mark where it begins, and in parts of 24 letters if it is longer."""
    return ["▁" + word[i:i + LONGEST_WORD] for i in range(0, len(word), LONGEST_WORD)]


def train(labelled: DataFrame, pieces: list[str], max_documents: int = TRAINING_DOCUMENTS,
          max_words: int = TRAINING_WORDS) -> tuple[list[str], np.ndarray]:
    """Languages and their piece probabilities, from rows (text, lang).

    About ``max_documents`` rows of each language are used, chosen by hash, and of those
    each language's ``max_words`` commonest words. Rows without a language are left out.
    """
    rows = labelled.where("lang is not null and text is not null")
    per = rows.groupBy("lang").count().withColumn("share", F.lit(float(max_documents)) / F.col("count"))
    chosen = rows.join(F.broadcast(per), "lang") \
        .where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share") * 1_000_000).select("lang", "text")
    segments, size = Segmentations(pieces), len(pieces) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column(0)):
                words, codes, _ = letter_runs(batch.column(1).filter(pc.equal(batch.column(0), lang)))
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(words)), words, pa.array(np.bincount(codes, minlength=len(words)))],
                                                 names=["lang", "word", "n"])

    def fit(lang: tuple, words: pd.DataFrame) -> pd.DataFrame:
        words = words[words["word"] != ""].sort_values(["n", "word"], ascending=[False, True]).head(max_words)
        parts = words["word"].map(cut_word)
        texts, counts = [p for cut in parts for p in cut], np.repeat(words["n"].to_numpy(float), parts.map(len))
        chances = np.full(size, 1 / size)
        for _ in range(ROUNDS if texts else 0):
            expected = segments.expected_counts(texts, counts, chances) + 0.1
            chances = expected / expected.sum()
        return pd.DataFrame({"lang": [lang[0]], "chances": [chances]})

    ship_python_code()
    counted = chosen.mapInArrow(count, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    models = counted.groupBy("lang").applyInPandas(fit, "lang string, chances array<double>").orderBy("lang").collect()
    return [m["lang"] for m in models], np.array([m["chances"] for m in models]).reshape(-1, size).T


def identify(documents: DataFrame, pieces: list[str], model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, its probability (0 to 1).

    Texts that are null or have no letter get ``und`` and a score of 0, as does every text
    if the model knows no language. Columns of those names in the input are replaced.
    """
    languages, chances = model
    kept = [c for c in documents.columns if c.lower() not in ("lang_pred", "score")]
    text, segments = kept.index("text"), Segmentations(pieces)

    def weigh(words: pa.StringArray) -> np.ndarray:
        """Each word's log-probability in each language."""
        parts = [cut_word(w) for w in words.to_numpy(zero_copy_only=False)]
        flat = [p for cut in parts for p in cut] or ["▁"]
        chance = np.concatenate([segments.forward(flat[i:i + SCORED_WORDS], chances) for i in range(0, len(flat), SCORED_WORDS)])
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        if (sizes != 1).any():  # some are cut, or the empty word is among them
            return np.add.reduceat(np.r_[chance, np.zeros((1, len(languages)))], np.cumsum(sizes) - sizes) * (sizes > 0)[:, None]
        return chance

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, text):
                words, codes, ends = letter_runs(batch.column(text))
                starts, best, score = np.r_[0, ends[:-1]], np.full(batch.num_rows, len(languages)), np.zeros(batch.num_rows)
                judged = np.flatnonzero(ends > starts) if languages else np.zeros(0, int)
                if len(judged):
                    total = np.stack([np.add.reduceat(of[codes], starts[judged]) for of in weigh(words).T], axis=1)
                    best[judged] = total.argmax(1)
                    score[judged] = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([*languages, UNKNOWN]).take(pa.array(best)), pa.array(score)],
                                                 names=[*kept, "lang_pred", "score"])

    ship_python_code()
    schema = with_fields(documents.select(*kept).schema, "lang_pred string, score double")
    return documents.select(*kept).mapInArrow(judge, schema)
