"""Text files read back as numbered lines, including files split across many tasks."""

from __future__ import annotations

import os

from tessera.session import work_dir
from tessera.sources.text import read_text_lines


def test_line_numbers_across_splits(spark):
    root = work_dir(spark, "t-text").replace("file:", "")
    os.makedirs(root)
    files = {
        "a.txt": [f"line {i} " + "x" * (i % 50) for i in range(3000)],
        "b.txt": ["", "mid\rcr", "ends with cr\r", "  ", "last"],
        "c.txt": ["only"],
    }
    for name, lines in files.items():
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as f:
            f.write("".join(line + "\n" for line in lines))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_text_lines(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_file: dict = {}
    for r in got:
        by_file.setdefault(os.path.basename(r.file_path), {})[r.line_no] = r.line
    assert sorted(by_file) == sorted(files)
    for name, lines in files.items():
        want = {i + 1: (line[:-1] if line.endswith("\r") else line) for i, line in enumerate(lines)}
        assert by_file[name] == want


def test_word_count_and_city_load_from_text_files(spark, tmp_path):
    from tessera.plans.cities import load_city_files
    from tessera.plans.words import count_words_in_files
    from tessera.sources.text import read_load_files

    folder = tmp_path / "one load"
    folder.mkdir()
    (folder / "a+b 50%.txt").write_text("Oslo,10.7,59.9\nbad line\nLima,-77,-12\n", encoding="utf-8")
    counts = count_words_in_files(spark, str(folder), str(tmp_path / "counts"))
    assert {r["word"]: r["count"] for r in counts.collect()} == {"Oslo,10.7,59.9": 1, "bad": 1, "line": 1, "Lima,-77,-12": 1}
    (folder / "b").write_text("Oslo,10.8,59.8\n", encoding="utf-8")
    lines = read_load_files(spark, str(folder))
    assert {r.file_path for r in lines.collect()} == {str(folder / "a+b 50%.txt"), str(folder / "b")}
    for _ in range(2):  # loading again changes nothing
        table = load_city_files(spark, [str(folder)], str(tmp_path / "cells"), str(tmp_path / f"rejects-{_}"))
        assert {tuple(r) for r in table.collect()} == {("Oslo", "Oslo", "10.8", "59.8"), ("Lima", "Lima", "-77", "-12")}
    assert [r.line for r in spark.read.parquet(str(tmp_path / "rejects-1")).collect()] == ["bad line"]


def test_byte_order_marks_are_kept(spark, tmp_path):
    """With and without a last line feed, in a file of many splits, and with CR before LF."""
    rows = [f"line {i}" for i in range(2000)]
    texts = {"a": "\ufeffone\ntwo\n", "b": "\ufeffone\ntwo", "c": "one\ntwo", "d": "\ufeff" + "\n".join(rows) + "\n", "e": "\ufeffx\r\ny\r\n", "f": "\ufeff\n"}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = {(r.file_path[-1], r.line_no): r.line for r in read_text_lines(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == {(name, i + 1): line for name, text in texts.items() for i, line in enumerate(text.replace("\r", "").removesuffix("\n").split("\n"))}
