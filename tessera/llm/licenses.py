"""Find licence notices in texts: an exact set-similarity join of text blocks with templates.

A template is a short notice. A block is a run of as many words as the template has, at any
place of a text. It matches if it holds at least ``CONTAINMENT`` of the template's distinct
words. Three filters spare nearly all comparisons and lose no match:

- prefix: words are ordered by how many documents have them, rarest first. A block can miss
  only so many words of a template, so it has one of the template's first few;
- length: a text with fewer words than a match needs has none;
- position: around such a word, enough of the template's words that come after it in that order must stand.

Phrases are templates whose words must all stand in a row.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ship_python_code

CONTAINMENT = 0.9
BATCH_TEXTS = 500

# Phrases and their labels.
PHRASES = [("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved")]

# Notices of common licences and their labels.
NOTICES = [
    ("Licensed under the Apache License, Version 2.0", "apache-2.0"),
    ("Released under the MIT License", "mit"),
    ("Licensed under the MIT License", "mit"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files, to deal in the Software without restriction", "mit"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
     "the following conditions are met", "bsd"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
     "Public License as published by the Free Software Foundation", "gpl"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mpl-2.0"),
    ("Licensed under CC BY-NC 4.0", "cc-by-nc"),
    ("Licensed under CC BY-SA 4.0", "cc-by-sa"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License", "cc-by"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "cc-by-nc"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "cc-by-sa"),
]

# A to Z become lower case, other ASCII characters but digits and letters become blanks.
_WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
                    for b in range(256))


def words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8: runs of digits, letters a to z in lower case, and characters beyond ASCII."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class Templates:
    """Phrases and notices, indexed by the few words one of which every match has."""

    def __init__(self, phrases: list[tuple[str, str]], notices: list[tuple[str, str]], frequency: dict[bytes, int],
                 containment: float = CONTAINMENT):
        def ordered(text: str) -> list[bytes]:
            return sorted(set(words(text)), key=lambda w: (frequency.get(w, 0), w))

        self.phrases: dict[bytes, list[tuple[list[bytes], str]]] = defaultdict(list)
        for text, label in phrases:
            self.phrases[ordered(text)[0]].append((words(text), label))
        self.notices = []  # (label, length in words, each word's place in the order, distinct words needed)
        self.prefixes: dict[bytes, list[int]] = defaultdict(list)
        for number, (text, label) in enumerate(notices):
            order = ordered(text)
            needed = math.ceil(containment * len(order) - 1e-9)
            self.notices.append((label, len(words(text)), {w: i for i, w in enumerate(order)}, needed))
            for word in order[:len(order) - needed + 1]:
                self.prefixes[word].append(number)
        self.known = {*self.phrases, *self.prefixes}

    def _find_notice(self, number: int, text: list[bytes], places: dict[bytes, list[int]]) -> list[dict]:
        """The blocks that match a notice; of those that overlap, the one with most of its words."""
        label, length, order, needed = self.notices[number]
        found = []
        if len(text) < needed:
            return found
        for at, rank in sorted((at, order[w]) for w in order.keys() & places.keys() if number in self.prefixes.get(w, ())
                               for at in places[w]):
            first = max(0, at - length + 1)
            if len({w for w in text[first:at + length] if order.get(w, -1) >= rank}) < needed:
                continue
            held, start = max((len(order.keys() & text[i:i + length]), -i) for i in range(first, at + 1))
            if held >= needed:
                block = {"label": label, "first_word": -start, "containment": held / len(order)}
                if found and -start < found[-1]["first_word"] + length:
                    found[-1] = max(found[-1], block, key=lambda b: b["containment"])
                else:
                    found.append(block)
        return found

    def find(self, text: str | None) -> tuple[int, list[dict], list[dict]]:
        """The number of words, every place of a phrase, and every block that matches a notice."""
        found = words(text)
        if self.known.isdisjoint(found):
            return len(found), [], []
        places = defaultdict(list)
        for i, word in enumerate(found):
            if word in self.known:
                places[word].append(i)
        stands = [{"label": label, "first_word": at - back, "containment": 1.0}
                  for word in self.phrases.keys() & places.keys() for phrase, label in self.phrases[word]
                  for back in [phrase.index(word)] for at in places[word]
                  if at >= back and found[at - back:at - back + len(phrase)] == phrase]
        numbers = {n for word in self.prefixes.keys() & places.keys() for n in self.prefixes[word]}
        return len(found), stands, [block for n in sorted(numbers) for block in self._find_notice(n, found, places)]


def word_frequencies(documents: DataFrame, counted: set[bytes]) -> dict[bytes, int]:
    """How many documents have each of the ``counted`` words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                total.update(counted.intersection(words(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())],
                                         names=["word", "n"])

    ship_python_code()
    rows = documents.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in rows.collect()}  # at most one row for each counted word


def scan(documents: DataFrame, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES,
         containment: float = CONTAINMENT) -> DataFrame:
    """One row per document: doc_id, n_words, phrases and notices.

    The two lists hold what was found in the text: label, first_word (counted from 0) and
    containment. ``phrases`` has every place of a phrase, ``notices`` every block that matches a notice,
    overlapping ones of a notice as one. Null and empty texts have no words; rows that repeat stay apart.
    """
    frequency = word_frequencies(documents, {w for text, _ in [*phrases, *notices] for w in words(text)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates(phrases, notices, frequency, containment)
        match = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("containment", pa.float64())]))
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH_TEXTS):
                batch = whole.slice(at, BATCH_TEXTS)
                counts, stands, blocks = zip(*(templates.find(text.as_py()) for text in batch.column(1)), strict=True)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(stands, match),
                                                  pa.array(blocks, match)], names=["doc_id", "n_words", "phrases", "notices"])

    ship_python_code()
    match = "array<struct<label:string,first_word:bigint,containment:double>>"
    return documents.select(F.col("doc_id").cast("bigint"), "text") \
        .mapInArrow(run, f"doc_id bigint, n_words bigint, phrases {match}, notices {match}")
