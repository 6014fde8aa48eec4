"""City lines: cells round trip back to rows, and loading the same lines twice changes nothing."""

from __future__ import annotations

from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.operators import cities
from tessera.plans import cities as city_jobs
from tessera.session import work_dir
from tests.oracle import as_set

SCHEMA = "line_id bigint, file_path string, line_no int, loaded_at timestamp, line string"
FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\r﻿é')), max_size=6)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(FIELD, FIELD, FIELD, FIELD), min_size=1, max_size=15))
def test_cells_round_trip_to_rows(spark, rows):
    lines = [(i, "f", i + 1, datetime(2026, 3, 2), ",".join(r)) for i, r in enumerate(rows)]
    df = spark.createDataFrame(lines, SCHEMA)
    parsed = {r.line_id: r for r in cities.parse_lines(df).collect()}
    cells = cities.line_cells(df).collect()
    assert len(cells) == 3 * len(parsed)
    for c in cells:
        p = parsed[c.line_id]
        assert c.row_key == p.city_name and c.value == getattr(p, c.qualifier)
    current = {r.row_key: (r.city_name, r.lng, r.lat)
               for r in cities.positions(cities.line_cells(df, carry=("line_no", "loaded_at"))).collect()}
    newest = {}
    for p in sorted(parsed.values(), key=lambda p: p.line_id):
        newest[p.city_name] = (p.city_name, p.lng, p.lat)
    assert current == newest


def test_loading_twice_changes_nothing(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/city_lines.parquet")
    root = work_dir(spark, "t-city-twice")
    once = city_jobs.load_city_lines(spark, lines, f"{root}/cells", f"{root}/rejects1")
    first = as_set(once.collect())
    twice = city_jobs.load_city_lines(spark, lines, f"{root}/cells", f"{root}/rejects2")
    assert as_set(twice.collect()) == first
