"""Compare Spark results with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import json
from decimal import Decimal

import duckdb

TABLES = ["visit_log", "change_records", "message_records", "message_deliveries", "corpus_lines", "city_lines", "score_cells"]


def normalize(v):
    """A comparable form: bytes as hex, floats rounded, JSON texts parsed, times naive."""
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, (float, Decimal)):
        return round(float(v), 6)
    if isinstance(v, dict):
        return sorted((normalize(k), normalize(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return [normalize(x) for x in v]
    if hasattr(v, "asDict"):
        return normalize(tuple(v))
    if isinstance(v, str) and v[:1] in "{[":
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None).isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def as_set(rows) -> list[str]:
    return sorted(json.dumps([normalize(x) for x in r], default=str) for r in rows)


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def assert_same(df, folder: str, sql: str) -> None:
    got, want = as_set(df.collect()), as_set(duck_rows(folder, sql))
    assert len(got) == len(want)
    diff = sorted(set(got) ^ set(want))[:5]
    assert got == want, diff
