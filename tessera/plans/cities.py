"""City-file jobs over ``city_lines``: parse, reject, cells, loads and the city table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import cities
from tessera.session import work_dir
from tessera.sinks.tables import write_table
from tessera.sources.tables import read_table
from tessera.sources.text import read_load_files

# Fields and validity of every city line, shared by the SQL below.
CITY_FIELDS_SQL = """
WITH p AS (
  SELECT *, regexp_replace(line, ',+$', '') AS t FROM city_lines
), f AS (
  SELECT *, CASE WHEN line = '' THEN [''] WHEN t = '' THEN []::VARCHAR[] ELSE string_split(t, ',') END AS fields
  FROM p
), g AS (
  SELECT *, CASE WHEN len(fields) < 3 THEN 'too_few_fields' WHEN fields[1] = '' THEN 'empty_key' END AS reason
  FROM f
), c AS (
  SELECT line_id, line_no, loaded_at, fields[1] AS row_key, 'city_name' AS qualifier, fields[1] AS value
  FROM g WHERE reason IS NULL
  UNION ALL
  SELECT line_id, line_no, loaded_at, fields[1], 'lng', fields[2] FROM g WHERE reason IS NULL
  UNION ALL
  SELECT line_id, line_no, loaded_at, fields[1], 'lat', fields[3] FROM g WHERE reason IS NULL
)
"""

PARSED_CITY_LINES_SQL = CITY_FIELDS_SQL + """
SELECT line_id, fields[1] AS city_name, fields[2] AS lng, fields[3] AS lat,
       CAST(len(fields) - 3 AS INTEGER) AS extra_fields
FROM g WHERE reason IS NULL
"""

REJECTED_CITY_LINES_SQL = CITY_FIELDS_SQL + "SELECT line_id, line, reason FROM g WHERE reason IS NOT NULL"

CITY_CELLS_SQL = CITY_FIELDS_SQL + """
SELECT line_id, row_key, 'position' AS family, qualifier, encode(value) AS value FROM c
"""

CITY_TABLE_SQL = CITY_FIELDS_SQL + """
SELECT row_key, 'position' AS family, qualifier, value, loaded_at, line_id FROM c
QUALIFY row_number() OVER (PARTITION BY row_key, qualifier ORDER BY loaded_at DESC, line_no DESC) = 1
"""

CURRENT_CITY_POSITIONS_SQL = CITY_FIELDS_SQL + """
SELECT row_key, fields[1] AS city_name, fields[2] AS lng, fields[3] AS lat
FROM (SELECT fields[1] AS row_key, * FROM g WHERE reason IS NULL)
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY loaded_at DESC, line_no DESC) = 1
"""

CITY_LOAD_CHANGES_SQL = CITY_FIELDS_SQL + """
, per_load AS (
  SELECT loaded_at, row_key, qualifier, value AS new_value FROM c
  QUALIFY row_number() OVER (PARTITION BY loaded_at, row_key, qualifier ORDER BY line_no DESC) = 1
), seq AS (
  SELECT *, lag(new_value) OVER (PARTITION BY row_key, qualifier ORDER BY loaded_at) AS old_value FROM per_load
)
SELECT loaded_at, row_key, qualifier, old_value, new_value FROM seq
WHERE old_value IS NULL OR old_value <> new_value
"""

LOAD_QUALITY_SQL = CITY_FIELDS_SQL + """
SELECT file_path, loaded_at, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS good_lines,
       count(*) FILTER (WHERE reason = 'too_few_fields') AS too_few_fields,
       count(*) FILTER (WHERE reason = 'empty_key') AS empty_key,
       count(DISTINCT CASE WHEN reason IS NULL THEN fields[1] END) AS cities
FROM g GROUP BY file_path, loaded_at
"""


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "city_lines")


def delimited_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Good city lines split into positional fields."""
    return cities.parse_lines(_lines(spark, folder))


def city_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """City lines that cannot be loaded, with the reason."""
    return cities.rejected_lines(_lines(spark, folder))


def rows_to_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The three cells each good line writes, values as UTF-8 bytes."""
    return cities.cells_as_bytes(_lines(spark, folder))


def city_file_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Ten raw lines, unparsed; the scan stops once ten rows are read."""
    return _lines(spark, folder).select("line_id", "line").limit(10)


def _load(spark: SparkSession, lines: DataFrame, table_path: str, rejects_path: str, order: tuple[str, ...], preview: int) -> DataFrame:
    """Print ``preview`` raw lines, write bad lines to ``rejects_path``, append the others' cells and return all cells."""
    lines.select("line_id", "line").show(preview, truncate=False)
    write_table(cities.rejected_lines(lines), rejects_path)
    write_table(cities.line_cells(lines, carry=("line_id", *order)), table_path, mode="append")
    return spark.read.parquet(table_path)


def load_city_lines(spark: SparkSession, lines: DataFrame, table_path: str, rejects_path: str,
                    preview: int = 10) -> DataFrame:
    """Load city lines into the cell table at ``table_path``; return the current table.

    Prints a preview of ``preview`` raw lines, writes bad lines with their line_id to
    ``rejects_path``, appends the versioned cells and reads the
    table back with the newest cell winning. Writing the same lines again adds only
    copies of existing versions, so the current table does not change.
    """
    return cities.upsert_state(_load(spark, lines, table_path, rejects_path, cities.LOAD_ORDER, preview))


def load_city_files(spark: SparkSession, paths: str | list[str], table_path: str, rejects_path: str, preview: int = 10) -> DataFrame:
    """Load text files of city lines as ``load_city_lines`` does; return one current position row per city.

    Files are loaded in the order of their paths, so later ones replace earlier ones.
    """
    cells = _load(spark, read_load_files(spark, paths), table_path, rejects_path, cities.FILE_ORDER, preview)
    return cities.positions(cells, cities.FILE_ORDER)


def city_load_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """All city lines upserted into a fresh city table under the shared folder."""
    root = work_dir(spark, "city-table")
    return load_city_lines(spark, _lines(spark, folder), f"{root}/cells", f"{root}/rejects")


def city_positions_current(spark: SparkSession, folder: str) -> DataFrame:
    """One current (city_name, lng, lat) row per city key."""
    cells = cities.line_cells(_lines(spark, folder), carry=("line_no", "loaded_at"))
    return cities.positions(cells)


def city_load_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Per load, the cells it changed, with old and new values."""
    return cities.load_diff(_lines(spark, folder))


def city_load_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per load file: lines, good lines, rejects by reason and distinct cities."""
    return cities.load_quality(_lines(spark, folder))
