"""Wide-column tables stored as versioned cells.

A cell table has one row per cell version: ``row_key, family, qualifier, value,
version``. The current value of a cell is the one with the highest version. Reading a
table as rows is a pivot: one ``groupBy(row_key)`` whose aggregates pick, per requested
qualifier, the value of the newest version -- latest-version resolution and pivot in a
single shuffle, with map-side partial aggregation so a row with many versions never
concentrates raw cells in one task. Filters on family and qualifier reach the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import utf8_text


def current_cells(cells: DataFrame, order: Column | str = "version",
                  keys: tuple[str, ...] = ("row_key", "family", "qualifier"),
                  carry: tuple[str, ...] = ("value", "version")) -> DataFrame:
    """Newest version of every cell: one row per ``keys`` with the ``carry`` columns.

    ``order`` decides the winner (highest wins); identical duplicates are harmless.
    """
    o = F.col(order) if isinstance(order, str) else order
    win = F.max_by(F.struct(*carry), o).alias("w")
    return cells.groupBy(*keys).agg(win).select(*keys, *[F.col(f"w.{c}").alias(c) for c in carry])


def scan_rows(cells: DataFrame, family: str, columns: list[str], decode: bool = True,
              on_missing: str = "null") -> DataFrame:
    """Read chosen qualifiers of one family as rows: ``row_key`` then one column each.

    Only rows with at least one listed cell appear; a missing cell is NULL. With
    ``on_missing="error"`` a missing cell raises instead, like a strict reader.
    """
    chosen = cells.where((F.col("family") == family) & F.col("qualifier").isin(columns))
    value = utf8_text("value") if decode else F.col("value")
    chosen = chosen.select("row_key", "qualifier", value.alias("value"), "version")
    aggs = [F.max_by("value", F.when(F.col("qualifier") == q, F.col("version"))).alias(q) for q in columns]
    rows = chosen.groupBy("row_key").agg(*aggs)
    if on_missing == "error":
        complete = F.lit(True)
        for q in columns:
            complete = complete & F.col(q).isNotNull()
        fail = F.raise_error(F.concat(F.lit("missing cell in row "), F.col("row_key")))
        rows = rows.withColumn("row_key", F.when(complete, F.col("row_key")).otherwise(fail))
    return rows


def preview_rows(cells: DataFrame, family: str, columns: list[str], n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest row keys, read as in ``scan_rows``.

    The n keys are found first (a distinct over one narrow column), then only their
    cells are pivoted; the key list has at most n entries, so it is broadcast.
    """
    chosen = cells.where((F.col("family") == family) & F.col("qualifier").isin(columns))
    keys = chosen.select("row_key").distinct().orderBy("row_key").limit(n)
    picked = chosen.join(F.broadcast(keys), "row_key", "left_semi")
    return scan_rows(picked, family, columns).orderBy("row_key")


def row_maps(cells: DataFrame, family: str) -> DataFrame:
    """Each row of one family as ``row_key, cells map<qualifier, value>, n_cells``."""
    fam = cells.where(F.col("family") == family).select(
        "row_key", "qualifier", utf8_text("value").alias("value"), "version")
    cur = current_cells(fam, keys=("row_key", "qualifier"))
    return (cur.groupBy("row_key")
            .agg(F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("cells"))
            .select("row_key", "cells", F.size("cells").alias("n_cells")))


def incomplete_rows(cells: DataFrame, family: str, columns: list[str]) -> DataFrame:
    """Rows of a family lacking some requested qualifiers: ``row_key, missing, present``."""
    fam = cells.where(F.col("family") == family).select("row_key", "qualifier")
    flags = [F.max(F.when(F.col("qualifier") == q, 1).otherwise(0)).alias(f"has_{i}")
             for i, q in enumerate(columns)]
    per_row = fam.groupBy("row_key").agg(*flags)
    missing = F.filter(F.array(*[F.when(F.col(f"has_{i}") == 0, F.lit(q)) for i, q in enumerate(columns)]),
                       lambda x: x.isNotNull())
    present = sum((F.col(f"has_{i}") for i in range(len(columns))), F.lit(0))
    return (per_row.select("row_key", missing.alias("missing"), present.cast("int").alias("present"))
            .where(F.size("missing") > 0))


def version_history(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """Every stored version of one qualifier: ``row_key, versions, history`` newest first."""
    sel = (cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
           .select("row_key", "version", utf8_text("value").alias("value"))
           .distinct())
    return (sel.groupBy("row_key")
            .agg(F.sort_array(F.collect_list(F.struct("version", "value")), asc=False).alias("history"))
            .select("row_key", F.size(F.array_distinct(F.transform("history", lambda h: h["version"])))
                    .alias("versions"), "history"))


# A decimal number, optionally signed, with optional fraction and exponent.
NUMBER_PATTERN = "\\A[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"


def numeric_or_null(text: Column) -> Column:
    """The value as a double when, stripped of ASCII blanks, it is a finite number."""
    stripped = F.regexp_replace(text, "\\A[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+\\z", "")
    return F.when(F.regexp_like(stripped, F.lit(NUMBER_PATTERN)), stripped.try_cast("double"))


def directory_score_summary(cells: DataFrame, family: str = "uds") -> DataFrame:
    """Per ``dir_id``: rows, rows with a numeric score, mean and max of those scores."""
    rows = scan_rows(cells, family, ["dir_id", "score"]).where(F.col("dir_id").isNotNull())
    num = numeric_or_null(F.col("score"))
    num = F.when(F.isnan(num) | (F.abs(num) == float("inf")), None).otherwise(num)
    return (rows.select("dir_id", num.alias("s"))
            .groupBy("dir_id").agg(F.count(F.lit(1)).alias("users"),
                                   F.count("s").alias("scored"),
                                   F.avg("s").alias("avg_score"),
                                   F.max("s").alias("max_score")))
