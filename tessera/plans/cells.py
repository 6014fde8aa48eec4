"""Jobs over the wide-column score table ``score_cells`` (one row per cell version)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import cells
from tessera.sources.tables import read_table

FAMILY = "uds"
SCAN_COLUMNS = ["jid", "dir_id", "score", "series_score"]

CURRENT_CELLS_SQL = """
SELECT row_key, family, qualifier, value, version FROM score_cells
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) = 1
"""

INCOMPLETE_ROWS_SQL = """
WITH r AS (
  SELECT row_key,
         max(CASE WHEN qualifier = 'jid' THEN 1 ELSE 0 END) AS h1,
         max(CASE WHEN qualifier = 'dir_id' THEN 1 ELSE 0 END) AS h2,
         max(CASE WHEN qualifier = 'score' THEN 1 ELSE 0 END) AS h3,
         max(CASE WHEN qualifier = 'series_score' THEN 1 ELSE 0 END) AS h4
  FROM score_cells WHERE family = 'uds' GROUP BY row_key
)
SELECT row_key,
       list_filter([CASE WHEN h1 = 0 THEN 'jid' END, CASE WHEN h2 = 0 THEN 'dir_id' END,
                    CASE WHEN h3 = 0 THEN 'score' END, CASE WHEN h4 = 0 THEN 'series_score' END],
                   lambda x: x IS NOT NULL) AS missing,
       CAST(h1 + h2 + h3 + h4 AS INTEGER) AS present
FROM r WHERE h1 + h2 + h3 + h4 < 4
"""


def _cells(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "score_cells")


def cell_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Newest version of every cell, bytes unchanged."""
    return cells.current_cells(_cells(spark, folder))


def score_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The score columns of every row, newest versions, missing cells NULL."""
    return cells.scan_rows(_cells(spark, folder), FAMILY, SCAN_COLUMNS)


def score_table_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The ten rows with the smallest row keys, as in the scan."""
    return cells.preview_rows(_cells(spark, folder), FAMILY, SCAN_COLUMNS, 10)


def cell_row_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Each row of the score family as a qualifier-to-value map."""
    return cells.row_maps(_cells(spark, folder), FAMILY)


def cell_rows_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Rows lacking some of the scanned columns, and which."""
    return cells.incomplete_rows(_cells(spark, folder), FAMILY, SCAN_COLUMNS)


def score_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored score version per row, newest first."""
    return cells.version_history(_cells(spark, folder), FAMILY, "score")


def dir_score_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Users, scored users, mean and max score per directory."""
    return cells.directory_score_summary(_cells(spark, folder), FAMILY)
