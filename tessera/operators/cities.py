"""Delimited city lines: parsing, rejects, cells and loads into the city table.

A line is ``city_name,lng,lat`` without header handling or quoting. It is split at
every comma with trailing empty fields dropped; a line with fewer than three fields or
an empty first field is bad. Fields keep their raw text (blanks, carriage returns,
byte-order marks, case). Each good line writes three cells of family ``position``
under the key field 1: city_name, lng and lat -- the key is also stored as a cell.

The newest line wins per cell. What makes a line newer depends on where lines come from:
the columns of ``LOAD_ORDER``, ``FILE_ORDER`` or ``RECORD_ORDER``, compared in turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import delimited_fields, field

FAMILY = "position"
QUALIFIERS = ("city_name", "lng", "lat")
LOAD_ORDER = ("loaded_at", "line_no")
FILE_ORDER = ("file_path", "line_no")
RECORD_ORDER = ("timestamp", "offset", "partition", "line")
TOO_FEW_FIELDS = "too_few_fields"
EMPTY_KEY = "empty_key"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (array) and ``reason`` (NULL for a good line) to each line."""
    f = delimited_fields("line")
    return (lines.withColumn("fields", f)
            .withColumn("reason", F.when(F.size("fields") < 3, F.lit(TOO_FEW_FIELDS))
                        .when(field(F.col("fields"), 0) == "", F.lit(EMPTY_KEY))))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Good lines as ``line_id, city_name, lng, lat, extra_fields``."""
    c = classify_lines(lines).where(F.col("reason").isNull())
    return c.select("line_id",
                    *[field(F.col("fields"), i).alias(q) for i, q in enumerate(QUALIFIERS)],
                    (F.size("fields") - 3).cast("int").alias("extra_fields"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Bad lines as ``line_id, line, reason``."""
    return classify_lines(lines).where(F.col("reason").isNotNull()).select("line_id", "line", "reason")


def line_cells(lines: DataFrame, carry: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Cells written by the good lines: ``*carry, row_key, family, qualifier, value``."""
    good = classify_lines(lines).where(F.col("reason").isNull())
    cell = F.explode(F.array(*[F.struct(F.lit(q).alias("qualifier"), field(F.col("fields"), i).alias("value"))
                               for i, q in enumerate(QUALIFIERS)]))
    return (good.select(*carry, field(F.col("fields"), 0).alias("row_key"), cell.alias("c"))
            .select(*carry, "row_key", F.lit(FAMILY).alias("family"), "c.qualifier", "c.value"))


def cells_as_bytes(lines: DataFrame) -> DataFrame:
    """``line_cells`` with the value as UTF-8 bytes, as written to the store."""
    return line_cells(lines).withColumn("value", F.encode("value", "UTF-8"))


def upsert_state(cells: DataFrame, order: tuple[str, ...] = LOAD_ORDER, carry: tuple[str, ...] = ("loaded_at", "line_id")) -> DataFrame:
    """Current city table from versioned cells that carry the columns of ``order`` and ``carry``.

    One row per ``row_key, qualifier``: family, value, and the ``carry`` columns of the
    winning line. Applying the same cells twice gives the same table.
    """
    win = F.max_by(F.struct("value", "family", *carry), F.struct(*order))
    return (cells.groupBy("row_key", "qualifier").agg(win.alias("w"))
            .select("row_key", F.col("w.family").alias("family"), "qualifier", F.col("w.value").alias("value"),
                    *[F.col(f"w.{c}").alias(c) for c in carry]))


def positions(cells: DataFrame, order: tuple[str, ...] = LOAD_ORDER) -> DataFrame:
    """Read the city table back as ``row_key, city_name, lng, lat`` (newest cells)."""
    aggs = [F.max_by("value", F.when(F.col("qualifier") == q, F.struct(*order))).alias(q) for q in QUALIFIERS]
    return cells.groupBy("row_key").agg(*aggs)


def load_diff(lines: DataFrame) -> DataFrame:
    """Per load (``loaded_at``), the cells whose value it changed: old and new value.

    The newest line of a load wins per cell; a cell's successive loads are compared in
    ``loaded_at`` order. The window holds at most one row per load for each cell.
    """
    cells = line_cells(lines, carry=("loaded_at", "line_no"))
    per_load = (cells.groupBy("loaded_at", "row_key", "qualifier")
                .agg(F.max_by("value", "line_no").alias("new_value")))
    w = Window.partitionBy("row_key", "qualifier").orderBy("loaded_at")
    return (per_load.withColumn("old_value", F.lag("new_value").over(w))
            .where(F.col("old_value").isNull() | (F.col("old_value") != F.col("new_value")))
            .select("loaded_at", "row_key", "qualifier", "old_value", "new_value"))


def load_quality(lines: DataFrame) -> DataFrame:
    """Per load file: lines, good lines, rejects by reason and distinct city keys."""
    c = classify_lines(lines)
    key = F.when(F.col("reason").isNull(), field(F.col("fields"), 0))
    return (c.groupBy("file_path", "loaded_at")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("reason").isNull(), 1)).alias("good_lines"),
                 F.count(F.when(F.col("reason") == TOO_FEW_FIELDS, 1)).alias("too_few_fields"),
                 F.count(F.when(F.col("reason") == EMPTY_KEY, 1)).alias("empty_key"),
                 F.count_distinct(key).alias("cities")))
