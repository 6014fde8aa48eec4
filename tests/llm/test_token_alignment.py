"""Token alignment against a plain comparison of all token pairs. All texts are made up for the tests."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.llm import alignment

TEXTS = [None, "", " ", "  two  blanks\n\n\ttab ", "plain words, and more words.", "plain words, and more words.",
         "<|endoftext|> </s> <s> <0x0A> [INST]", "keeps ▁ no byte", "Grüße, 東京タワー 🙂 é ", "\u0000  　x", "x" * 50_000,
         "ab " * 20_000, "don't 12345 a1b2 -- ... <unk>"]


@pytest.fixture(scope="module")
def files():
    return alignment.tokenizer_files()


def encoded(first, second, names, text):
    """(id, start, end) of both sides' tokens, by the libraries' own encoding; none if a text's bytes are not kept."""
    a = first.encode(" " + text, add_special_tokens=False).ids
    b = second.encode(text)
    sides = []
    for ids, tokens in ((a, [names[i] for i in a]), (b, [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                                                         for i in b for p in [second.id_to_piece(i)]])):
        if b"".join(tokens) != (" " + text).encode():
            return [], []
        at, spans = 0, []
        for i, token in zip(ids, tokens, strict=True):
            spans.append((i, at, at + len(token)))
            at += len(token)
        sides.append(spans)
    return sides


def expected(files, texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_str(files[0]), SentencePieceProcessor(model_proto=files[1])
    first.encode_special_tokens = True
    names = {i: t for t, i in alignment.byte_tokens(files[0]).items()}
    rows, links = [], []
    for text in texts:
        a, b = encoded(first, second, names, text) if text else ([], [])
        both = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [([], []) for _ in both]
        for side, tokens in enumerate((a, b)):
            for i, _, e in tokens:
                groups[bisect_left(both, e)][side].append(str(i))
        found, start = [], 0
        for i, s, e in a:
            while start < len(b) and b[start][2] <= s:
                start += 1
            at = start
            while at < len(b) and b[at][1] < e:
                found.append((i, b[at][0]))
                at += 1
        links.append(found)
        rows.append([len(a), len(b), len(groups), ";".join("|".join(map(",".join, g)) for g in groups), len(found)])
    count = Counter(pair for found in links for pair in found)
    most = defaultdict(int)
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    return [(*row, sum(count[x] == most[x[1]] for x in found), sum(count[x] for x in found))
            for row, found in zip(rows, links, strict=True)]


@pytest.mark.parametrize("frequent", [100_000, 3])
def test_alignment_equals_comparing_all_pairs(spark, files, monkeypatch, frequent):
    """With few frequent pairs, nearly all counts come by the shuffled join."""
    monkeypatch.setattr("tessera.llm.common.FREQUENT_KEYS", frequent)
    texts = [t for t in TEXTS if len(t or "") < 50_000 or frequent > 3]
    rows = [(i % 5, t) for i, t in enumerate(texts)]  # ids repeat
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").select("*", F.lit("x").alias("links"), F.lit(1).alias("row"))
    aligned = alignment.align(documents, *files)
    got = alignment.count_links(aligned, alignment.piece_count(files[1]))
    names = ["n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum"]
    assert sorted(map(tuple, got.select("doc_id", *names).collect())) == \
        sorted((i % 5, *row) for i, row in enumerate(expected(files, texts)))


def test_no_documents(spark, files):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert alignment.count_links(alignment.align(none, *files), 32_000).collect() == []
