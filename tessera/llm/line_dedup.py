"""Remove passages that repeat across a corpus, by windows of three consecutive lines.

Lines are cut at the ends of sentences and clauses, and each part counts as a line here, so that
passages are found wherever lines break and wherever in a sentence they begin. Every window of three lines is hashed; shorter texts have one
window, filled up with blank lines. A window found more than once in the corpus keeps
its first occurrence, by document id and position. The lines that later occurrences cover
are merged into runs, and runs long enough to be a passage are removed: initials in a name,
closing braces and other short phrases stay, however often they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import free_name, positions
from tessera.sinks.tables import stored

WINDOW_LINES = 3
# In UTF-8: about 20 English words or 33 Chinese characters.
PASSAGE_BYTES = 100
# Between characters, so that each line keeps what ends it. Initials and short abbreviations end nothing.
LINE_ENDS = r"(?<=\n)|(?<=[\p{L}\p{N}]{3}[.!?,;:][ \t])|(?<=[。！？])"


def _document_key() -> Column:
    """Rows that repeat both id and text are one document."""
    return F.struct("doc_id", F.xxhash64("text").alias("text"))


def repeated_windows(documents: DataFrame) -> DataFrame:
    """Later occurrences of repeated windows, one row per document: (key, starts).

    ``starts`` are the sorted positions of those windows. Windows whose lines are all
    blank do not count.
    """
    lines = F.split(F.coalesce("text", F.lit("")), LINE_ENDS)
    hashes = F.transform(F.transform(lines, lambda x: F.btrim(x, F.lit(" \t\n"))), lambda x: F.when(x != "", F.xxhash64(x)))
    hashed = stored(documents.select(_document_key().alias("key"), hashes.alias("h")), "lines")
    window = F.transform(positions(F.greatest(F.size("h") - (WINDOW_LINES - 1), F.lit(1))), lambda i: F.when(
        F.coalesce(*[F.get("h", i + k) for k in range(WINDOW_LINES)]).isNotNull(),
        F.xxhash64(*[F.coalesce(F.get("h", i + k), F.lit(0)) for k in range(WINDOW_LINES)])))
    # Most windows occur once, so documents and positions are carried only for the others.
    repeated = stored(hashed.select(F.explode(window).alias("window")).where("window is not null")
                      .groupBy("window").count().where("count > 1").select("window"), "repeated")
    found = stored(hashed.select("key", F.posexplode(window).alias("start", "window"))
                   .join(repeated, "window", "left_semi"), "found")
    first = found.groupBy("window").agg(F.min(F.struct("key", "start")).alias("first"))
    return found.join(first, "window").where(F.struct("key", "start") != F.col("first")) \
        .groupBy("key").agg(F.sort_array(F.collect_set("start")).alias("starts"))


def remove_repeated_passages(documents: DataFrame, passage_bytes: int = PASSAGE_BYTES) -> DataFrame:
    """``documents`` with repeated passages cut out of ``text``, plus ``removed_lines``.

    Repeats of fewer than ``passage_bytes`` in a row stay. All rows and other columns stay as
    they are, and null texts stay null; a document that only repeats earlier ones ends up with
    an empty text. ``removed_lines`` counts each part of a line. A column called
    ``removed_lines`` in the input is replaced.
    """
    key, starts, cut = (free_name(documents, f"passage_{x}") for x in ("key", "starts", "cut"))
    later = repeated_windows(documents).select(F.col("key").alias(key), F.col("starts").alias(starts))
    columns = [c for c in documents.columns if c.lower() != "removed_lines"]
    joined = documents.select(*columns, _document_key().alias(key)).join(later, key, "left") \
        .withColumn(cut, F.when(F.col(starts).isNotNull(), _cut(F.col("text"), F.col(starts), passage_bytes)))
    return joined.select(
        *[F.when(F.col(cut)["removed"] > 0, F.col(cut)["text"]).otherwise(F.col("text")).alias(c) if c == "text" else F.col(c) for c in columns],
        F.coalesce(F.col(cut)["removed"], F.lit(0)).alias("removed_lines"))


def _cut(text: Column, starts: Column, passage_bytes: int) -> Column:
    """What is left of ``text`` without its long runs, and how many lines those have.

    Each step is a function of an array's only element, so that Spark works it out once,
    however often later steps and filters refer to it.
    """
    def long_runs(line: Column, s: Column) -> Column:
        # A run begins at a window that the one before does not reach, and ends with the last window before the next run.
        begins = F.filter(s, lambda p, i: (i == 0) | (p > F.get(s, i - 1) + WINDOW_LINES))
        ends = F.transform(F.filter(s, lambda p, i: (i == F.size(s) - 1) | (F.get(s, i + 1) > p + WINDOW_LINES)),
                           lambda p: F.least(p + WINDOW_LINES, F.size(line)))
        return F.filter(F.arrays_zip(begins.alias("begin"), ends.alias("end")), lambda r: F.octet_length(
            F.array_join(F.slice(line, r["begin"] + 1, r["end"] - r["begin"]), "")) >= passage_bytes)

    def rest(line: Column, run: Column) -> Column:
        # What stays before each run, then what stays after the last.
        before = F.transform(run, lambda r, i: F.array_join(F.slice(
            line, F.coalesce(F.get(run, i - 1)["end"], F.lit(0)) + 1, r["begin"] - F.coalesce(F.get(run, i - 1)["end"], F.lit(0))), ""))
        last = F.get(run, F.size(run) - 1)["end"]
        left = F.concat(F.array_join(before, ""), F.array_join(F.slice(line, last + 1, F.size(line) - last), ""))
        # Where the last line goes, so does the line feed before it.
        return F.struct(F.when(last == F.size(line), F.regexp_replace(left, r"\n\z", "")).otherwise(left).alias("text"),
                        F.aggregate(run, F.lit(0), lambda n, r: n + r["end"] - r["begin"]).alias("removed"))

    split = F.array(F.struct(F.split(text, LINE_ENDS).alias("lines"), starts.alias("starts")))
    with_runs = F.transform(split, lambda d: F.struct(d["lines"].alias("lines"), long_runs(d["lines"], d["starts"]).alias("runs")))
    return F.get(F.transform(with_runs, lambda d: rest(d["lines"], d["runs"])), 0)
