"""Wide-column reads: fixtures for missing and versioned cells, and a pandas model of
the whole score table for the jobs whose results SQL cannot decode."""

from __future__ import annotations

import math
import re

import pandas as pd
import pytest

from tessera.operators import cells
from tessera.plans import cells as cell_jobs

SCHEMA = "row_key string, family string, qualifier string, value binary, version bigint"
COLS = ["jid", "dir_id", "score", "series_score"]


def test_missing_cells_are_null_and_newest_version_wins(spark):
    rows = [("r1", "uds", q, v.encode(), 1) for q, v in zip(COLS, ["1", "d", "90", "300"])]
    rows += [("r2", "uds", "jid", b"2", 1), ("r2", "uds", "dir_id", b"d", 1), ("r2", "uds", "series_score", b"5", 1)]
    rows += [("r3", "uds", "score", b"10", 1), ("r3", "uds", "score", b"20", 5), ("r3", "uds", "score", b"20", 5)]
    rows += [("r4", "uds", "class_id", b"1", 1), ("r4", "meta", "score", b"-1", 1)]
    got = {r.row_key: r for r in cells.scan_rows(spark.createDataFrame(rows, SCHEMA), "uds", COLS).collect()}
    assert sorted(got) == ["r1", "r2", "r3"]
    assert got["r2"].score is None and got["r1"].score == "90"
    assert got["r3"].score == "20" and got["r3"].jid is None
    with pytest.raises(Exception):
        cells.scan_rows(spark.createDataFrame(rows, SCHEMA), "uds", COLS, on_missing="error").collect()


def model(folder: str) -> pd.DataFrame:
    pdf = pd.read_parquet(f"{folder}/score_cells.parquet")
    pdf["text"] = pdf["value"].map(lambda b: b.decode("utf-8", "replace"))
    return pdf.drop_duplicates(["row_key", "family", "qualifier", "version", "text"])


def current(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.sort_values("version").groupby(["row_key", "family", "qualifier"]).tail(1)


def test_scan_preview_and_maps_match_model(spark, sf001):
    pdf = model(sf001)
    cur = current(pdf[(pdf.family == "uds")])
    wide = cur[cur.qualifier.isin(COLS)].pivot(index="row_key", columns="qualifier", values="text")
    got = {r.row_key: tuple(r)[1:] for r in cell_jobs.score_table_scan(spark, sf001).collect()}
    assert len(got) == len(wide)
    for key, row in wide.iterrows():
        want = tuple(None if (isinstance(row.get(c), float) or row.get(c) is None) else row.get(c) for c in COLS)
        assert got[key] == want
    preview = [r.row_key for r in cell_jobs.score_table_preview(spark, sf001).collect()]
    assert preview == sorted(wide.index)[:10]
    maps = {r.row_key: (r.cells, r.n_cells) for r in cell_jobs.cell_row_maps(spark, sf001).collect()}
    want_maps = cur.groupby("row_key").apply(lambda g: dict(zip(g.qualifier, g.text)), include_groups=False)
    assert len(maps) == len(want_maps)
    for key, m in want_maps.items():
        assert maps[key] == (m, len(m))


def test_versions_and_directory_summary_match_model(spark, sf001):
    pdf = model(sf001)
    sc = pdf[(pdf.family == "uds") & (pdf.qualifier == "score")]
    got = {r.row_key: r for r in cell_jobs.score_versions(spark, sf001).collect()}
    assert len(got) == sc.row_key.nunique()
    for key, g in sc.groupby("row_key"):
        hist = sorted(zip(g.version, g.text), reverse=True)
        assert [(h.version, h.value) for h in got[key].history] == hist
        assert got[key].versions == g.version.nunique()
    cur = current(pdf[pdf.family == "uds"])
    wide = cur.pivot(index="row_key", columns="qualifier", values="text")
    wide = wide[wide["dir_id"].notna()]
    number = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")

    def num(s):
        if not isinstance(s, str):
            return None
        t = s.strip(" \t\n\r\f\v")
        return float(t) if number.fullmatch(t) and math.isfinite(float(t)) else None

    wide = wide.assign(s=wide["score"].map(num))
    summary = {r.dir_id: r for r in cell_jobs.dir_score_summary(spark, sf001).collect()}
    assert len(summary) == wide["dir_id"].nunique()
    for d, g in wide.groupby("dir_id"):
        r = summary[d]
        scores = g["s"].dropna()
        assert (r.users, r.scored) == (len(g), len(scores))
        if len(scores):
            assert math.isclose(r.avg_score, scores.mean()) and r.max_score == scores.max()
        else:
            assert r.avg_score is None and r.max_score is None


def test_scan_pushes_filters_to_parquet(spark, sf001):
    plan = cell_jobs.score_table_scan(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(family), EqualTo(family,uds)" in plan
    assert "In(qualifier" in plan
