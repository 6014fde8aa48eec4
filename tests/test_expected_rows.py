"""Reports on a handful of rows, with results written by hand. All rows are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

from tessera.operators import cells, changes, cities, visits, windows
from tessera.sources.tables import RECORD_SCHEMA, SCHEMAS

ONE, TWO = datetime(2026, 3, 2), datetime(2026, 3, 3)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_city_loads(spark):
    lines = spark.createDataFrame([
        (1, "a", 1, ONE, "Oslo,10,59"), (2, "a", 2, ONE, "Oslo,11,59"), (3, "a", 3, ONE, "x,1"), (4, "a", 4, ONE, ",1,2"),
        (5, "b", 1, TWO, "Oslo,11,60"), (6, "b", 2, TWO, "")], SCHEMAS["city_lines"])
    assert rows(cities.load_diff(lines)) == sorted([
        (ONE, "Oslo", "city_name", None, "Oslo"), (ONE, "Oslo", "lng", None, "11"), (ONE, "Oslo", "lat", None, "59"),
        (TWO, "Oslo", "lat", "59", "60")], key=str)
    assert rows(cities.load_quality(lines)) == [("a", ONE, 4, 2, 1, 1, 1), ("b", TWO, 2, 1, 1, 0, 1)]


def test_change_reports(spark):
    def record(offset, value, at):
        return (None, value, "t", 0, offset, at, 0)

    hour = datetime(2026, 3, 2, 7)
    sent = int((hour - datetime(1970, 1, 1)).total_seconds()) * 1000
    event = '{"before":null,"after":null,"op":"%s","ts_ms":%d}'
    records = spark.createDataFrame([
        record(1, (event % ("c", sent - 40)).encode(), hour), record(1, (event % ("c", sent - 40)).encode(), hour),
        record(2, (event % ("u", sent + 20)).encode(), hour), record(3, None, hour), record(4, b"[", hour),
        record(5, b'{"before":1,"after":2,"ts_ms":null}', hour)], RECORD_SCHEMA)
    assert rows(changes.op_counts(records)) == [(hour, k, 1) for k in ("c", "none", "rejected", "tombstone", "u")]
    assert rows(changes.feed_lag(records)) == [(hour, 2, 10.0, 40, 1)]


def test_visit_reports(spark):
    def visit(i, user, url, cost, second, delay=0):
        return (i, user, url, 1, cost, datetime(2026, 3, 2, 0, 0, second), datetime(2026, 3, 2, delay, 0, second))

    res = visits.ANCHOR_URL
    log = spark.createDataFrame([
        visit(1, 1, res, 5, 0), visit(2, 1, "a", None, 1, 2), visit(2, 1, "a", None, 1, 2), visit(3, 1, "b", 7, 2),
        visit(4, 2, res, 1, 3, 1), visit(5, 2, "a", None, 4), visit(6, 2, "b", 2, 5)], SCHEMAS["visit_log"])
    assert rows(visits.url_cost_totals(log)) == sorted([("a", 2, None, 2), ("b", 2, 9, 2), (res, 2, 6, 2)], key=str)
    assert rows(visits.late_daily(log)) == [(date(2026, 3, 2), 6, 1, 7200)]
    assert rows(visits.path_counts(log)) == [("a", "b", None, 2, 2)]
    assert [r.visit_id for r in visits.next_steps(log, in_order=True).collect()] == [1, 4]


def test_message_windows_and_incomplete_rows(spark):
    def message(offset, key, second):
        return (key, b"m", "t", 0, offset, datetime(2026, 3, 2, 0, 0, second), 0)

    log = spark.createDataFrame([message(1, b"a", 0), message(1, b"a", 0), message(2, b"a", 9), message(3, None, 59)],
                                RECORD_SCHEMA)
    assert rows(windows.sender_counts(log)) == [("t", ONE, 3, 2, 1)]
    assert rows(windows.approx_sender_counts(log, "10 seconds", None)) == [
        ("t", ONE, 2, 1), ("t", ONE.replace(second=50), 1, 0)]
    stored = spark.createDataFrame([
        ("whole", "uds", q, b"1", 1) for q in ("jid", "dir_id", "score", "series_score", "update_time", "class_id")
    ] + [("part", "uds", "jid", b"1", 1), ("part", "uds", "score", b"1", 1)], SCHEMAS["score_cells"])
    assert [r[0] for r in rows(cells.incomplete_rows(stored, "uds", ["jid", "dir_id", "score"]))] == ["part"]
