"""Change events to documents and rejects, on small hand-made records.

The change events below are made up for the test; they imitate a database change
feed but describe no real rows.
"""

from __future__ import annotations

import json
from datetime import datetime

from tessera.operators import changes
from tessera.sources.tables import RECORD_SCHEMA

T = datetime(2026, 3, 2, 0, 0, 0)
INTAKE = {"ref": 4071, "username": "mira.k", "password": "x1", "comment": "new intake"}


def rec(offset, value, partition=0, key=b'{"ref":4071}'):
    v = value.encode() if isinstance(value, str) else value
    return (key, v, "campusdb.school.user_info", partition, offset, T, 0)


def event(**members):
    return json.dumps(members)


def frame(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_documents_and_reasons(spark):
    rows = [
        rec(23, event(before=None, after=INTAKE, source={"db": "school"}, op="c", ts_ms=1772500000123)),
        rec(25, event(before=INTAKE, after={**INTAKE, "comment": "x y"}, op="u", ts_ms=1772500000250)),
        rec(26, event(before=INTAKE, after=None, op="d", ts_ms=1772500000375)),
        rec(27, event(before=None, after=INTAKE, ts_ms=None)),
        rec(28, "  " + event(before=None, after=None, ts_ms=5) + " \n"),
        rec(29, event(after=INTAKE, ts_ms=1)),
        rec(30, event(before=None, after=INTAKE)),
        rec(31, None),
        rec(32, "[1,2,3]"),
        rec(33, '"quoted"'),
        rec(34, "not json"),
        rec(35, ""),
        rec(36, event(before=None, after=INTAKE, ts_ms=7)[:-5]),
        rec(37, "null"),
        rec(38, event(before=None, after=None, ts_ms=9) + " trailing"),
    ]
    df = frame(spark, rows)
    docs = {r.offset: r for r in changes.documents(df).collect()}
    assert sorted(docs) == [23, 25, 26, 27, 28]
    assert docs[23].doc_id == "1772500000123" and docs[23].before == "null"
    assert json.loads(docs[23].after) == INTAKE
    assert json.loads(docs[25].after)["comment"] == "x y"
    assert docs[26].after == "null"
    assert docs[27].doc_id == "null"
    assert docs[28].doc_id == "5"
    reasons = {r.offset: r.reason for r in changes.rejects(df).collect()}
    assert reasons == {29: "missing_field", 30: "missing_field", 31: "null_value", 32: "not_object",
                       33: "not_object", 34: "malformed_json", 35: "malformed_json", 36: "malformed_json",
                       37: "not_object", 38: "malformed_json"}


def test_latest_document_wins_by_offset_then_partition(spark):
    same = event(before=None, after=INTAKE, ts_ms=100)
    later = event(before=INTAKE, after=None, ts_ms=100)
    rows = [rec(5, same, partition=1), rec(9, later, partition=0), rec(9, same, partition=2), rec(9, same, partition=2)]
    index = changes.latest_documents(changes.documents(frame(spark, rows))).collect()
    assert len(index) == 1
    assert (index[0].partition, index[0].offset) == (2, 9)
    coll = changes.id_collisions(frame(spark, rows)).collect()
    assert [(c.doc_id, c.events, c.lost, c.kept_partition, c.kept_offset) for c in coll] == [("100", 3, 2, 2, 9)]


def test_lossless_ids_keep_every_event(spark):
    rows = [rec(1, event(before=None, after=INTAKE, ts_ms=100)), rec(2, event(before=None, after=INTAKE, ts_ms=100)),
            rec(2, event(before=None, after=INTAKE, ts_ms=100))]
    ids = sorted(r.doc_id for r in changes.lossless_documents(frame(spark, rows)).collect())
    assert ids == ["campusdb.school.user_info:0:1", "campusdb.school.user_info:0:2"]


def test_replay_and_history(spark):
    a = {"ref": 7, "username": "u1", "password": None, "comment": None, "class_id": 3, "updated_at": 1}
    b = {**a, "username": "u2"}
    c = {"ref": 8, "username": "v", "class_id": 4}
    rows = [rec(1, event(before=None, after=a, op="c", ts_ms=1)), rec(2, event(before=a, after=b, op="u", ts_ms=2)),
            rec(3, event(before=None, after=c, op="r", ts_ms=3)), rec(4, event(before=c, after=None, op="d", ts_ms=4)),
            rec(5, event(before=None, after=None, op="u", ts_ms=5)), rec(6, None)]
    snap = {r.ref: r for r in changes.replay_snapshot(frame(spark, rows)).collect()}
    assert list(snap) == [7]
    assert (snap[7].username, snap[7].class_id, snap[7].last_op, snap[7].last_ts_ms) == ("u2", 3, "u", 2)
    hist = {r.ref: r for r in changes.change_history(frame(spark, rows)).collect()}
    assert hist[7].events == 2 and [h.offset for h in hist[7].history] == [1, 2]
    assert [h.op for h in hist[8].history] == ["r", "d"]


def test_unwrap_types(spark):
    src = {"version": "made-up-1", "db": "school", "table": "user_info", "snapshot": False}
    rows = [rec(23, event(before=None, after=INTAKE, source=src, op="c", ts_ms=1772500000123)),
            rec(25, event(before=None, after=None, ts_ms=3))]
    got = {r.offset: r for r in changes.unwrap(frame(spark, rows)).collect()}
    assert got[23].after.ref == 4071 and got[23].after.username == "mira.k" and got[23].before is None
    assert (got[23].db, got[23].table_name, got[23].snapshot, got[23].op) == ("school", "user_info", False, "c")
    assert got[25].op is None and got[25].db is None and got[25].ts_ms == 3


def test_reasons_agree_with_a_strict_parser(spark):
    """Made-up damage to JSON texts; Python's parser without its extensions decides."""
    good = event(before=None, after={"n": 1.5, "s": "a]}b"}, ts_ms=5)
    texts = [good, f" {good}\n", good.replace('"', "'"), good + good, good + "}", good + "]", good + ",{}", good + "],[{}",
             good.replace("5}", "NaN}"), "[1] [2]", "[1]", "1", "1 2", "1],[2", "true", '"a"', "'a'", "", " ", "{}", "{", "]", "[", ",",
             "NaN", "nul", "null", "{}{}", '{"a":1,}', '{"a" 1}']

    def expected(text):
        def refuse(name):
            raise ValueError(name)
        try:
            value = json.loads(text, parse_constant=refuse)
        except ValueError:
            return "malformed_json"
        if not isinstance(value, dict):
            return "not_object"
        return None if {"before", "after", "ts_ms"} <= value.keys() else "missing_field"

    df = frame(spark, [rec(i, t) for i, t in enumerate(texts)])
    reasons = {r.offset: r.reason for r in changes.rejects(df).collect()}
    assert {t: reasons.get(i) for i, t in enumerate(texts)} == {t: expected(t) for t in texts}
