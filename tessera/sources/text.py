"""Plain-text files read back as numbered lines.

Lines end at a line feed only (a lone carriage return stays inside the line); one
carriage return right before the line feed is removed. A byte-order mark at the start of a
file is kept in its first line: Spark's reader drops it, but it shows in the file's size, which
then exceeds that of its lines by two or three bytes. In compressed files it stays lost. Line numbers are computed
without sending a whole file to one task: each file split is numbered locally from its
scan position, and a small table of per-split line counts gives each split's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _plain_path(uri: Column) -> Column:
    """The path as it was named: escapes decoded, and without a scheme for local files."""
    return F.regexp_replace(F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), "^file:/+", "/")


def read_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``file_path, line_no (1-based), line`` for every line of every file under ``path``."""
    return _numbered_lines(spark, path)


def read_load_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Text files as load lines: ``line_id, file_path, line_no, line``; ``line_id`` is a hash of path and line number.

    Files have no time of loading: name them so that their paths sort in the order in which
    they are to be loaded (``operators.cities.FILE_ORDER``).
    """
    return _numbered_lines(spark, path).select(F.xxhash64("file_path", "line_no").alias("line_id"), "file_path", "line_no", "line")


def _numbered_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    raw = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
           .select(_plain_path(F.col("_metadata.file_path")).alias("file_path"),
                   F.col("_metadata.file_size").alias("file_size"),
                   F.col("_metadata.file_block_start").alias("block_start"),
                   F.monotonically_increasing_id().alias("scan_pos"), "value"))
    splits = raw.groupBy("file_path", "file_size", "block_start").agg(
        F.min("scan_pos").alias("first_pos"), F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("value") + 1).alias("bytes"))
    whole = Window.partitionBy("file_path")
    before = whole.orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file_path", "block_start", "first_pos", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
                           (F.col("file_size") - F.sum("bytes").over(whole)).isin(2, 3).alias("marked"))
    line_no = (F.col("before") + F.col("scan_pos") - F.col("first_pos") + 1).cast("int")
    mark = F.when(F.col("marked") & (line_no == 1), F.lit("\ufeff")).otherwise("")
    return raw.join(splits, ["file_path", "block_start"]).select(
        "file_path", line_no.alias("line_no"), F.concat(mark, F.regexp_replace("value", "\\r\\z", "")).alias("line"))
