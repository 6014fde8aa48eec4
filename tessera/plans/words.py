"""Word-count jobs over the text lines table ``corpus_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import words
from tessera.session import work_dir
from tessera.sinks.tables import write_table
from tessera.sources.tables import read_table, table_path
from tessera.sources.text import read_text_lines

# Tokens of every line under the JVM split rule, shared by the SQL below.
TOKENS_SQL = r"""
WITH l AS (
  SELECT line_id, file_path, line, regexp_replace(line, '[ \t\n\v\f\r]+$', '') AS t FROM corpus_lines
), tok AS (
  SELECT line_id, file_path,
         CASE WHEN line = '' THEN [''] WHEN t = '' THEN []::VARCHAR[]
              ELSE string_split_regex(t, '[ \t\n\v\f\r]') END AS arr
  FROM l
), occ AS (
  SELECT line_id, file_path, unnest(arr) AS word FROM tok
)
"""

WORD_COUNT_SQL = TOKENS_SQL + "SELECT word, count(*) AS count FROM occ GROUP BY word"

NONEMPTY_WORD_COUNT_SQL = TOKENS_SQL + "SELECT word, count(*) AS count FROM occ WHERE word <> '' GROUP BY word"

WORD_COUNT_BY_FILE_SQL = TOKENS_SQL + "SELECT file_path, word, count(*) AS count FROM occ GROUP BY ALL"

LINE_TOKENS_SQL = TOKENS_SQL + """
SELECT line_id, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS pos, unnest(arr) AS token FROM tok
"""

TOP_WORDS_SQL = TOKENS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM (SELECT word, count(*) AS count FROM occ WHERE word <> '' GROUP BY word)
ORDER BY count DESC, word LIMIT 20
"""

WORD_LINE_FREQUENCY_SQL = TOKENS_SQL + """
SELECT word, count(DISTINCT line_id) AS lines, count(DISTINCT file_path) AS files, count(*) AS count
FROM occ WHERE word <> '' GROUP BY word
"""

FILE_TOKEN_STATS_SQL = r"""
WITH l AS (
  SELECT file_path, line, regexp_replace(line, '[ \t\n\v\f\r]+$', '') AS t FROM corpus_lines
), tok AS (
  SELECT file_path, line,
         CASE WHEN line = '' THEN [''] WHEN t = '' THEN []::VARCHAR[]
              ELSE string_split_regex(t, '[ \t\n\v\f\r]') END AS arr
  FROM l
)
SELECT file_path, count(*) AS lines,
       count(*) FILTER (WHERE line = '') AS empty_lines,
       count(*) FILTER (WHERE line <> '' AND len(arr) = 0) AS blank_lines,
       CAST(sum(len(arr)) AS BIGINT) AS tokens,
       CAST(sum(len(list_filter(arr, lambda x: x = ''))) AS BIGINT) AS empty_tokens,
       CAST(max(length(line)) AS INTEGER) AS max_line_chars
FROM tok GROUP BY file_path
"""


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "corpus_lines")


def count_words_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Count tokens over a lines table at ``input_path`` and write ``word, count`` to ``output_path``."""
    lines = spark.read.parquet(input_path).select("line")
    write_table(words.word_count(lines), output_path)
    return spark.read.parquet(output_path)


def count_words_in_files(spark: SparkSession, text_path: str, output_path: str) -> DataFrame:
    """Count tokens over the text files under ``text_path`` and write ``word, count`` to ``output_path``."""
    write_table(words.word_count(read_text_lines(spark, text_path)), output_path)
    return spark.read.parquet(output_path)


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Word count of the corpus, written as a table under the shared folder."""
    return count_words_job(spark, table_path(folder, "corpus_lines"), work_dir(spark, "word-count"))


def word_count_nonempty(spark: SparkSession, folder: str) -> DataFrame:
    """Word count without the empty-string token."""
    return words.word_count(_lines(spark, folder), drop_empty=True)


def word_count_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts per file."""
    return words.word_count_by_file(_lines(spark, folder))


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token with its position in the line."""
    return words.line_tokens(_lines(spark, folder))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent non-empty tokens."""
    return words.top_words(_lines(spark, folder), 20)


def word_line_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and files containing each token, and its total count."""
    return words.word_line_frequency(_lines(spark, folder))


def file_token_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file line and token profile."""
    return words.file_token_stats(_lines(spark, folder))


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct tokens (HyperLogLog++) and the exact token count."""
    return words.approx_distinct_words(_lines(spark, folder))


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy-hitter tokens above a 0.1% share, from bounded-memory summaries."""
    return words.approx_top_words(_lines(spark, folder))
