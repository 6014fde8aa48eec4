"""Jobs without a SQL statement, checked against a Python model over whole tables."""

from __future__ import annotations

import json

import pandas as pd
import pytest

from tessera.operators.changes import chain_breaks
from tessera.plans import changes as change_jobs
from tessera.plans import records as record_jobs
from tessera.sources.tables import read_table

IMAGE_FIELDS = ["ref", "username", "password", "comment", "class_id", "updated_at"]


def events(folder: str):
    """Distinct valid change events as (partition, offset, parsed object)."""
    pdf = pd.read_parquet(f"{folder}/change_records.parquet").drop_duplicates(["topic", "partition", "offset"])
    out = []
    for r in pdf.itertuples():
        if r.value is None:
            continue
        try:
            obj = json.loads(r.value.decode("utf-8", "replace"))
        except ValueError:
            continue
        if isinstance(obj, dict) and all(k in obj for k in ("before", "after", "ts_ms")):
            out.append((r.partition, r.offset, obj))
    return out


def image(v):
    if not isinstance(v, dict):
        return None
    return tuple(v.get(f) for f in IMAGE_FIELDS)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_unwrap_matches_model(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    want = {}
    for p, o, e in events(folder):
        src = e.get("source") if isinstance(e.get("source"), dict) else {}
        want[(p, o)] = (e.get("op"), e.get("ts_ms"), image(e["before"]), image(e["after"]),
                        src.get("db"), src.get("table"), src.get("snapshot"))
    got = {(r.partition, r.offset): (r.op, r.ts_ms, None if r.before is None else tuple(r.before),
                                     None if r.after is None else tuple(r.after), r.db, r.table_name, r.snapshot)
           for r in change_jobs.change_unwrap(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_history_matches_model(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    per_ref: dict = {}
    for p, o, e in events(folder):
        after, before = e["after"], e["before"]
        ref = after.get("ref") if isinstance(after, dict) else (
            before.get("ref") if after is None and isinstance(before, dict) else None)
        if ref is not None:
            per_ref.setdefault(ref, []).append(((o, p), (o, e.get("op"), e.get("ts_ms"))))
    want = {ref: (len(v), [h for _, h in sorted(v)]) for ref, v in per_ref.items()}
    got = {r.ref: (r.events, [tuple(h) for h in r.history])
           for r in change_jobs.user_change_history(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("tables,hot", [("sf0.01", {}), ("odd", {}), ("sf0.01", dict(hot_share=1e-4, min_hot_rows=3, target_rows=2))])
def test_chain_breaks_match_model(spark, data_root, tables, hot):
    """Also with every row of more than three events cut into chunks of two."""
    folder = f"{data_root}/{tables}"
    per_ref: dict = {}
    for p, o, e in events(folder):
        after, before = e["after"], e["before"]
        ref = after.get("ref") if isinstance(after, dict) else (
            before.get("ref") if after is None and isinstance(before, dict) else None)
        if ref is not None:
            per_ref.setdefault(ref, []).append((o, p, before, after))
    want = set()
    for ref, changes in per_ref.items():
        previous, state = None, {}
        for o, p, before, after in sorted(changes, key=lambda x: x[:2]):
            if isinstance(before, dict):
                absent = object()
                fields = sorted(k for k in before.keys() | state.keys() if before.get(k, absent) != state.get(k, absent))
                if fields:
                    want.add((ref, p, o, previous, tuple(fields)))
            previous, state = o, after if isinstance(after, dict) else {}
    got = chain_breaks(read_table(spark, folder, "change_records"), **hot).collect()
    assert {(r.ref, r.partition, r.offset, r.previous_offset, tuple(r.fields)) for r in got} == want and len(got) == len(want) > 0


def test_envelopes_round_trip(spark, sf001):
    pdf = pd.read_parquet(f"{sf001}/message_records.parquet")
    got = record_jobs.record_envelope(spark, sf001).collect()
    assert len(got) == len(pdf)

    def text(b):
        return None if b is None else b.decode("utf-8", "replace")

    want = sorted(json.dumps({"partition": int(r.partition), "offset": int(r.offset), "topic": r.topic,
                              "value": text(r.value), "key": text(r.key)}, sort_keys=True)
                  for r in pdf.itertuples())
    envs = [json.loads(r.envelope) for r in got]
    assert all(list(e) == ["partition", "offset", "topic", "value", "key"] for e in envs)
    assert sorted(json.dumps(e, sort_keys=True) for e in envs) == want


def test_city_preview_is_ten_input_lines(spark, sf001):
    from tessera.plans import cities as city_jobs

    got = city_jobs.city_file_preview(spark, sf001).collect()
    lines = pd.read_parquet(f"{sf001}/city_lines.parquet")
    index = dict(zip(lines.line_id, lines.line))
    assert len(got) == 10 and len({r.line_id for r in got}) == 10
    assert all(index[r.line_id] == r.line for r in got)
