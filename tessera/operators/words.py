"""Word counting and corpus profiling over text lines.

Input is a DataFrame of lines (``line`` plus whatever identifies it). Tokens follow
``tessera.functions.text.tokens``. Every count is a hash aggregation with map-side
partial aggregation, so a very frequent token never concentrates raw rows in one task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import tokens
from tessera.session import ship_python_code


def line_tokens(lines: DataFrame, line_id: str = "line_id") -> DataFrame:
    """One row per token: ``line_id, pos (0-based), token``."""
    return lines.select(line_id, F.posexplode(tokens("line")).alias("pos", "token"))


def explode_words(lines: DataFrame, drop_empty: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence, column ``word``, plus the ``keep`` columns."""
    return lines.select(*keep, F.explode(tokens("line", drop_empty)).alias("word"))


def word_count(lines: DataFrame, drop_empty: bool = False) -> DataFrame:
    """``word, count`` over all lines; '' is a word unless ``drop_empty``."""
    return explode_words(lines, drop_empty).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_by_file(lines: DataFrame) -> DataFrame:
    """``file_path, word, count``: occurrences of each token in each file."""
    return (explode_words(lines, keep=("file_path",))
            .groupBy("file_path", "word").agg(F.count(F.lit(1)).alias("count")))


def top_words(lines: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent non-empty tokens: ``rank, word, count``.

    Ordered by count descending, then token by code point; the top-n is taken per
    partition and merged, so only n rows per task reach the final step.
    """
    counts = word_count(lines, drop_empty=True)
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(n)
    w = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).alias("rank"), "word", "count")


def word_line_frequency(lines: DataFrame) -> DataFrame:
    """``word, lines, files, count`` for every non-empty token."""
    per_line = (explode_words(lines, drop_empty=True, keep=("line_id", "file_path"))
                .groupBy("word", "line_id", "file_path").agg(F.count(F.lit(1)).alias("occ")))
    return per_line.groupBy("word").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("file_path").alias("files"),
        F.sum("occ").alias("count"))


def file_token_stats(lines: DataFrame) -> DataFrame:
    """Per file: lines, empty and blank lines, tokens, empty tokens, longest line."""
    t = tokens("line")
    return (lines.select("file_path", "line", t.alias("t"))
            .groupBy("file_path").agg(
                F.count(F.lit(1)).alias("lines"),
                F.count(F.when(F.col("line") == "", 1)).alias("empty_lines"),
                F.count(F.when((F.col("line") != "") & (F.size("t") == 0), 1)).alias("blank_lines"),
                F.sum(F.size("t")).cast("bigint").alias("tokens"),
                F.sum(F.size(F.filter("t", lambda x: x == ""))).cast("bigint").alias("empty_tokens"),
                F.max(F.char_length("line")).cast("int").alias("max_line_chars")))


def approx_distinct_words(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: HyperLogLog++ estimate of distinct tokens and the exact token count."""
    return explode_words(lines).agg(
        F.approx_count_distinct("word", rsd).alias("distinct_words"),
        F.count(F.lit(1)).alias("tokens"))


def _misra_gries(batches, capacity: int):
    """Misra-Gries summary of one partition's words in at most ``capacity`` counters.

    Each estimate undercounts by at most (words seen) / (capacity + 1).
    """
    counters = pd.Series(dtype="int64")
    for pdf in batches:
        counts = pdf["word"].value_counts()
        counters = counters.add(counts, fill_value=0).astype("int64")
        if len(counters) > capacity:
            cut = counters.nlargest(capacity + 1).iloc[-1]
            counters = counters[counters > cut] - cut
    if len(counters):
        yield pd.DataFrame({"word": counters.index.astype(object), "est": counters.values})


def approx_top_words(lines: DataFrame, share: float = 0.001, error: float = 0.00025) -> DataFrame:
    """Heavy hitters: tokens whose share of all tokens may reach ``share``.

    Each task keeps a Misra-Gries summary of at most 1/error counters, so memory per task
    is bounded whatever the data size. Summaries are merged by summing, which keeps the
    undercount of every estimate below error * N. Tokens with an estimate of at least
    (share - error) * N are reported, which includes every token at or above ``share``.
    """
    ship_python_code()
    capacity = int(round(1.0 / error))
    words = explode_words(lines)
    summaries = words.mapInPandas(lambda it: _misra_gries(it, capacity), "word string, est bigint")
    merged = summaries.groupBy("word").agg(F.sum("est").alias("est_count"))
    total = words.agg(F.count(F.lit(1)).alias("n"))
    return (merged.where(F.col("est_count") >= total.select(F.col("n") * (share - error)).scalar())
            .select("word", "est_count"))
