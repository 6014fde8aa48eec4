"""Licence scans against a comparison of every block with every template. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re

from pyspark.sql import functions as F

from tessera.llm import licenses

PHRASES = [("b a b", "bab"), ("cc by", "cc-by"), ("a", "one")]
NOTICES = [("a b c d e f g h i j", "ten"), ("a a b c", "few"), ("x y", "xy"), ("Zoë q z", "zoe")]


def plain_words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(text, share):
    words = plain_words(text)
    phrases = {(label, i) for p, label in PHRASES for i in range(len(words)) if words[i:i + len(p.split())] == p.split()}
    blocks = {}
    for n, label in NOTICES:
        notice = plain_words(n)
        need = math.ceil(share * len(set(notice)) - 1e-9)
        for i in range(len(words)):
            held = len(set(notice) & set(words[i:i + len(notice)]))
            if held >= need:
                blocks.setdefault(label, {})[i] = held / len(set(notice))
    return len(words), phrases, blocks


def test_scan_equals_comparing_every_block(spark):
    draw = random.Random(5)
    texts = [None, "", " .,! ", "A,B;a-B a b", "CC-BY cc_by cc by", "ZOË Zoë q_z", "a " * 20_000, "ab" * 30_000]
    texts += [" ".join(draw.choices("abcdefghijxyzq", k=draw.randint(1, 60))) for _ in range(400)]
    texts += [" ".join([*draw.choices("vw", k=9), *draw.sample("abcdefghij", 9), *draw.choices("vw", k=9)]) for _ in range(50)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("phrases", F.lit(1))
    matched = 0
    for share in (0.8, 1.0):
        for row in licenses.scan(documents, PHRASES, NOTICES, share).collect():
            n, phrases, blocks = brute_force(texts[row.doc_id], share)
            assert row.n_words == n
            assert {(m.label, m.first_word) for m in row.phrases} == phrases and len(row.phrases) == len(phrases)
            assert {m.label for m in row.notices} == blocks.keys()
            for label, found in blocks.items():
                mine = {m.first_word: m.containment for m in row.notices if m.label == label}
                assert mine.items() <= found.items() and max(mine.values()) == max(found.values())
                length = next(len(plain_words(t)) for t, name in NOTICES if name == label)
                assert all(any(abs(i - j) < 2 * length for j in mine) for i in found)  # none far from those returned
                matched += 1
    assert matched > 100


def test_common_licences_are_told_apart(spark):
    texts = ["Code: released under the MIT license!", "Licensed under the Apache License, Version 2.0.", "released under the old license",
             "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0."]
    rows = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [sorted({m.label for m in [*r.phrases, *r.notices]}) for r in rows] == [["mit"], ["apache-2.0"], [], ["gpl"], ["cc-by", "cc-by-nc"]]


def test_no_documents(spark):
    assert licenses.scan(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
