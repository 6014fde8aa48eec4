"""Corpus operators on small tables that each test builds; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import (chat, decontaminate, fingerprints, language, line_dedup, near_dedup, packing, pii, quality,
                         url_filter)

DOCS = "doc_id bigint, text string"


def prose(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefghiklmnoprstu") for _ in range(draw.randint(2, 9))) for _ in range(words)]


def frame(spark, texts, extra=""):
    """Documents numbered from 0; ``extra`` adds null columns, for names that operators use themselves."""
    df = spark.createDataFrame(list(enumerate(texts)), DOCS)
    return df.select("*", *[F.lit(None).cast("string").alias(c) for c in extra.split()])


ODD = [None, "", " \n\n \n", "word", "\u0000 ퟿ é", "x" * 50_000, "a b c d e " * 5000]


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)}


def test_leaks_equal_brute_force(spark):
    items = [" ".join(prose(i, n)) for i, n in enumerate((5, 9, 30, 60, 200))] + [None, "too short"]
    texts = [*ODD]
    for i, item in enumerate(items[:5]):
        words = item.split()
        for cut in (0, len(words) // 12, len(words) // 6, len(words) // 3):
            texts.append(" ".join([*prose(100 + i, 300), *words[cut:], *prose(200 + i, 300)]))
    texts.append(texts[-4])
    found = decontaminate.find_leaks(frame(spark, texts, "key item_id"), spark.createDataFrame(
        list(enumerate(items)), "item_id bigint, text string")).collect()
    expected = {(d, i) for d, t in enumerate(texts) for i, x in enumerate(items)
                if shingles(x) and len(shingles(x) & shingles(t)) >= 0.8 * len(shingles(x))}
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected) > 10
    docs = frame(spark, texts, "leak_key")
    kept = decontaminate.remove_leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string"))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {d for d, _ in expected}


def cut_passages(texts, passage_bytes):
    """Brute force: remove every run of lines or clauses in windows of three that came before, if it is long enough."""
    seen, out = set(), []
    for text in texts:
        lines = re.split(r"(?<=\n)|(?<=[^\W_]{3}[.!?,;:][ \t])|(?<=[。！？])", text or "")
        gone = set()
        for i in range(max(1, len(lines) - 2)):
            window = tuple(x.strip(" \t\n") for x in [*lines, "", ""][i:i + 3])
            if any(window):
                if window in seen:
                    gone |= {i, i + 1, i + 2}
                seen.add(window)
        runs, rest = [], sorted(gone & set(range(len(lines))))
        for i in rest:
            if runs and runs[-1][-1] == i - 1:
                runs[-1].append(i)
            else:
                runs.append([i])
        gone = {i for run in runs if len("".join(lines[i] for i in run).encode()) >= passage_bytes for i in run}
        left = "".join(x for i, x in enumerate(lines) if i not in gone)
        out.append((left.removesuffix("\n") if len(lines) - 1 in gone else left) if gone else text)
    return out


@pytest.mark.parametrize("passage_bytes", [1, 8])
def test_repeated_passages_equal_brute_force(spark, passage_bytes):
    draw = random.Random(3)
    texts = ["\n".join(draw.choice("abcde ") for _ in range(draw.randint(1, 12))) for _ in range(150)]
    texts = list(dict.fromkeys([*ODD, *texts, "p\nq\nr\ns\np\nq\nr", "1\np\nq\nr\ns\n2"]))
    got = line_dedup.remove_repeated_passages(frame(spark, texts, "removed_lines key window"), passage_bytes)
    rows = {r.doc_id: r for r in got.collect()}
    assert [rows[i].text for i in range(len(texts))] == cut_passages(texts, passage_bytes)
    assert got.columns == ["doc_id", "text", "key", "window", "removed_lines"]


def test_passages_are_found_wherever_lines_break(spark):
    one, two, three, four = (" ".join(prose(i, 20)) + "end." for i in range(4))
    texts = [f"{one} {two} {three}", f"New. {one} {two}\n{three} End.", f"{four}\n{one}", f"{four}\n{one}", four, four]
    rows = line_dedup.remove_repeated_passages(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], "New. End.", texts[2], "", four, ""]


def test_short_repeats_stay(spark):
    """Initials, closing braces and short phrases occur in many texts and are no passages."""
    texts = [f"{' '.join(prose(i, 30))} by J. R. R. Tolkien. He wrote.\n    }}\n  }}\n}}\nYes. No. Maybe. {i}" for i in range(20)]
    rows = line_dedup.remove_repeated_passages(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == texts and {r.removed_lines for r in rows} == {0}


def test_rows_that_repeat_id_and_text_are_one_document(spark):
    text = "\n".join(" ".join(prose(i, 10)) for i in range(5))
    rows = spark.createDataFrame([(None, text), (None, text), (3, text), (3, text + "\nnew")], DOCS)
    got = line_dedup.remove_repeated_passages(rows).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, text), (0, text), (3, ""), (3, "new")]


def test_url_rules_and_learned_verdicts(spark):
    rules = [("org/", "allow"), ("a.org/x/", "block"), ("com/de/", "block")]
    cases = {"http://B.ORG/": ("b.org", "/", "org/", "allow"), "http://w.a.org/x/1?q": ("w.a.org", "/x/1", "a.org/x/", "block"),
             "http://xorg/x": ("xorg", "/x", None, None), "http://a.org": ("a.org", "", None, None),
             "https://É.com/de/é#a": ("É.com", "/de/é", "com/de/", "block"), "a.org/x/": ("", "", None, None), None: ("", "", None, None)}
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id int, url string")
    labelled = spark.createDataFrame([(f"http://s{i}.net/{'bad' if i % 2 else 'good'}/{i}", i % 2) for i in range(400)],
                                     "url string, blocked int")
    model = url_filter.train(labelled)
    rows = sorted(url_filter.judge(pages, rules, model).collect())
    for row, (host, path, rule, verdict) in zip(rows, cases.values(), strict=True):
        assert (row.host, row.path, row.rule) == (host, path, rule) and row.verdict in ([verdict] if verdict else ["allow", "block"])
    unseen = spark.createDataFrame([(i, f"http://t{i}.net/{'bad' if i % 2 else 'good'}/x{i}") for i in range(60)], "page_id int, url string")
    assert all((r.verdict == "block") == (r.page_id % 2 == 1) for r in url_filter.judge(unseen, [], model).collect())
    assert url_filter.train(labelled.where("blocked = 1")) == 1.0 and url_filter.train(labelled.limit(0)) == 0.0
    assert {r.verdict for r in url_filter.judge(pages, [], 0.0).collect()} == {"allow"}


def test_quality_on_held_out_texts(spark):
    clean = [" ".join(prose(i, 120)).capitalize() + "." for i in range(200)]
    junk = [" ".join(w.upper() + "!!" for w in prose(i, 120)) for i in range(200)]
    df = spark.createDataFrame([(i, t, i % 2) for i, t in enumerate(x for p in zip(clean, junk, strict=True) for x in p)],
                               "doc_id bigint, text string, quality int")
    measured = quality.with_statistics(df)
    model = quality.train(measured.where("doc_id % 4 > 1"))
    scored = quality.score(measured.where("doc_id % 4 < 2"), model).collect()
    assert np.mean([(r.score > 0.5) == (r.quality == 1) for r in scored]) > 0.98
    odd = quality.score(quality.with_statistics(frame(spark, ODD)), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert {r.score for r in quality.score(measured, quality.train(measured.limit(0))).collect()} == {0.5}


def test_packing_is_whole_and_tight(spark):
    definition = packing.tokenizer_definition()
    texts = [*ODD, "It's 42, isn't it?", "Ünï côdé́ ΑΣ İ <|endoftext|> x",
             "ab\x1ccd \x1d e\x1e\x1ff\x85g\xa0h", *[" ".join(prose(i, 3 ** (i % 8))) + "." for i in range(60)]]
    rows = packing.pack_documents(frame(spark, texts), definition, 512).collect()
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(definition)
    pieces = {(r.doc_id, r.piece): r for r in rows}
    assert len(pieces) == len(rows)
    for i, text in enumerate(texts):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for n, at in enumerate(range(0, len(ids), 512)):
            r, part = pieces.pop((i, n)), ids[at:at + 512]
            assert (r.start, r.length, r.ids_crc32) == (at, len(part), zlib.crc32(part.tobytes()))
    assert not pieces
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert filled[r.sequence_id] == r.offset
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 512 and len(filled) <= sum(filled.values()) / 512 * 1.05 + 1


def test_words_are_encoded_in_parts(monkeypatch):
    """A worker never hands more words to the vocabulary's own encoder than it may hold at a time."""
    monkeypatch.setattr(packing, "JOINED_WORDS", 3)
    tokenizer, sizes = packing.WordTokenizer(packing.tokenizer_definition()), []
    whole = tokenizer.tokenizer

    class Recorder:
        def encode_batch_fast(self, words, **options):
            sizes.append(len(words))
            return whole.encode_batch_fast(words, **options)

    tokenizer.tokenizer = Recorder()
    texts = ["4x2 it's plain a-b 7,5 words c3po", "", "more plain words, then 1999 x_y"]
    ids, ends = tokenizer.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, ends)[:-1]] == [whole.encode(t, add_special_tokens=False).ids for t in texts]
    assert max(sizes) == 3 and len(sizes) > 1


def test_packing_deals_repeated_rows_into_groups(spark):
    pieces = spark.createDataFrame([(None, 0, 7, "x")] * 300 + [(1, 0, 100, "y")], "doc_id bigint, piece int, length bigint, pack_group string")
    rows = packing.pack(pieces, 100, group_pieces=50).collect()
    assert len(rows) == 301 and {r.pack_group for r in rows} == {"x", "y"} and len({r.sequence_id >> 40 for r in rows}) > 3
    assert len({(r.sequence_id, r.offset) for r in rows}) == 301 and max(r.offset + r.length for r in rows) <= 100


def test_best_fit_equals_a_plain_search():
    draw = random.Random(5)
    lengths = sorted((draw.randint(1, 100) for _ in range(500)), reverse=True)
    rooms, expected = [], []
    for n in lengths:
        fits = [room for room in rooms if room >= n]
        room = min(fits, default=100)
        if fits:
            rooms.remove(room)
        rooms.append(room - n)
        expected.append(100 - room)
    assert packing.best_fit(lengths, 100)[1] == expected


def test_fingerprints_estimate_weighted_jaccard(spark):
    base = prose(1, 400)
    texts = [*[" ".join(base[:400 - k] + prose(50 + k, k)) for k in (0, 40, 130, 400)], " ".join(base[::-1]), *ODD[:4]]
    rows = {r.doc_id: r.signature for r in fingerprints.signatures(frame(spark, texts), ["doc_id"], samples=200).collect()}
    for i in range(4):
        a, b = Counter(texts[0].split()), Counter(texts[i].split())
        similar = sum((a & b).values()) / sum((a | b).values())
        assert abs(np.mean([x == y for x, y in zip(rows[0], rows[i], strict=True)]) - similar) < 0.13
    assert rows[0] == rows[4] and rows[5] == rows[6] == rows[7] == [0] * 200 != rows[8]


def test_forward_pass_sums_all_segmentations():
    pieces = ["▁", "▁a", "a", "ab", "b", "ba", "▁ab"]
    chances = np.random.default_rng(1).random((len(pieces) + 1, 2))

    def brute(word):
        if not word:
            return np.ones(2)
        total = np.zeros(2)
        for n in range(1, len(word) + 1):
            if word[:n] in pieces or n == 1:
                total += chances[pieces.index(word[:n]) if word[:n] in pieces else -1] * brute(word[n:])
        return total

    words = ["▁abab", "▁b", "▁aabba", "▁azb"]
    assert np.allclose(np.exp(language.Segmentations(pieces).forward(words, chances)), [brute(w) for w in words])


def test_languages_on_held_out_texts(spark):
    kinds = {"en": ["the", "with", "thing", "was", "other"], "de": ["der", "nicht", "ung", "schön", "keit"]}
    draw = random.Random(2)
    rows = [(i, " ".join(draw.choices(kinds[k], k=20)), k) for i, k in enumerate(["en", "de"] * 40)]
    df = spark.createDataFrame(rows, DOCS + ", lang string")
    pieces = language.vocabulary()
    model = language.train(df.where("doc_id < 40"), pieces)
    assert all(r.lang_pred == r.lang for r in language.identify(df, pieces, model).collect())
    odd = language.identify(frame(spark, ODD, "score"), pieces, model).collect()
    assert [r.lang_pred == "und" for r in odd] == [True] * 3 + [False] * 4 and all(0 <= r.score <= 1 for r in odd)
    assert [r.lang_pred for r in language.identify(frame(spark, ["²³ Ⅷ 12 _", "é"]), pieces, model).collect()][0] == "und"
    nothing = language.train(df.limit(0), pieces)
    assert {r.lang_pred for r in language.identify(df, pieces, nothing).collect()} == {"und"}


def test_near_duplicates_form_classes(spark):
    texts, groups = [*ODD], [0, 0, 2, 3, 4, 5, 6]
    for g in range(12):
        base = prose(g, 300)
        groups += [len(texts)] * 5
        for copy in range(5):
            words = list(base)
            words[40 * copy:40 * copy + 2] = prose(1000 + 10 * g + copy, 2)
            texts.append(" ".join(words))
    texts += [" ".join(prose(500, 100) + prose(600 + i, 200)) for i in range(8)] + [texts[-1], "Word"]
    docs = frame(spark, texts, "key root first_id")
    classes = {r.doc_id: r.class_id for r in near_dedup.classes(docs).collect()}
    alone = range(len(groups), len(texts) - 2)
    expected = {**dict(enumerate(groups)), **{i: i for i in alone}, len(texts) - 2: len(groups) - 1, len(texts) - 1: len(texts) - 1}
    expected[len(texts) - 2] = groups[-1]
    assert classes == expected
    kept = near_dedup.keep_one_of_each(docs.union(docs.limit(20)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values())) and kept.columns == docs.columns


@pytest.mark.parametrize("crowd", [30, 130])
def test_small_pair_in_a_bucket_of_many_others(spark, monkeypatch, crowd):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 50)
    monkeypatch.setattr(near_dedup, "_buckets", lambda texts, weights: texts.select("key", F.lit(1).cast("bigint").alias("bucket")).distinct())
    base, pair = prose(1, 200), prose(2, 200)
    texts = [" ".join([*base, *prose(100 + i, 2)]) for i in range(crowd)] + [" ".join([*pair, x]) for x in ("one", "two")]
    classes = {r.doc_id: r.class_id for r in near_dedup.classes(frame(spark, texts)).collect()}
    assert classes == {**dict.fromkeys(range(crowd), 0), crowd: crowd, crowd + 1: crowd}


@pytest.mark.parametrize("two_blocks", [False, True])
def test_joining_links_equal_comparing_all_pairs(monkeypatch, two_blocks):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 7)
    draw = np.random.default_rng(2)
    joined = 0
    for _ in range(60):
        base = {int(v): float(draw.choice([1, 1.25, 2, 2.5])) for v in draw.integers(0, 60, 25)}
        texts = [{v: w if draw.random() > 0.1 else w + 1 for v, w in base.items() if draw.random() > 0.06} for _ in range(12)]
        root, left = draw.integers(0, 9, 12), (np.arange(12) < 5) | (not two_blocks)
        alike = {(i, j) for i in range(12) for j in range(12) if root[i] != root[j] and left[i] and (not two_blocks or not left[j])
                 for both in [sum(min(w, texts[j].get(v, 0)) for v, w in texts[i].items())]
                 if both >= 0.8 * (sum(texts[i].values()) + sum(texts[j].values()) - both)}
        links = near_dedup.joining_links(np.repeat(np.arange(12), [len(t) for t in texts]), np.array([v for t in texts for v in t], np.uint64),
                                         np.array([w for t in texts for w in t.values()], "f4"), root, left)
        assert set(links) <= alike

        def classes(pairs):
            of = list(range(9))
            for i, j in pairs:
                of = [of[root[j]] if x == of[root[i]] else x for x in of]
            return {frozenset(r for r in range(9) if of[r] == x) for x in of}

        assert classes(links) == classes(alike)
        joined += len(links)
    assert joined > 50


def test_connected_follows_long_chains(spark):
    links = spark.range(40).select(F.struct(F.col("id").alias("a"), F.lit(0).cast("bigint").alias("b")).alias("a"),
                                   F.struct((F.col("id") + 1).alias("a"), F.lit(0).cast("bigint").alias("b")).alias("b"))
    roots = near_dedup.connected(links.where("a.a != 20")).collect()
    assert len(roots) == 41 and [len({r.root for r in roots if (r.key.a > 20) == after}) for after in (False, True)] == [1, 1]
    assert {r.root for r in roots if r.key.a > 20}.isdisjoint(r.root for r in roots if r.key.a <= 20)


# Made up for the test: no real person's numbers.
PRIVATE = {"4111111111111111": r"\d{16}", "4111 1111 1111 1111": r"\d{4} \d{4} \d{4} \d{4}", "10.20.30.40": r"[\d.]{7,15}",
           "+1 (234) 555-0199": r"\+1 \(234\) \d{3}-\d{4}", "2001-02-03": r"(19|20)\d\d-\d\d-\d\d", "123-45-6789": r"\d{3}-\d\d-\d{4}",
           "some.one@mail.example.com": r"user-[0-9a-f]{12}@example\.invalid"}


def test_pseudonyms_keep_format_and_links(spark):
    texts = [f"a {x} b {x}, é{i}" for i, x in enumerate(PRIVATE)] + [*PRIVATE, *ODD, "4111111111111112 2001-02-30 2.0.0 v1.2.3.4.5"]
    df = pii.pseudonymise(frame(spark, texts, "replaced_values pii_found"), "key")
    rows = {r.doc_id: r for r in df.collect()}
    for i, (value, form) in enumerate(PRIVATE.items()):
        fresh = rows[i + len(PRIVATE)].text
        assert re.fullmatch(form, fresh) and fresh != value, (value, fresh)
        assert rows[i].text == f"a {fresh} b {fresh}, é{i}" and rows[i].replaced_values == 2
    for i in range(2 * len(PRIVATE), len(texts)):
        assert rows[i].text == texts[i] and rows[i].replaced_values == 0


def test_neighbouring_numbers_are_replaced_each(spark):
    """Made up for the test: no real person's numbers."""
    card, phone, day = "4111 1111 1111 1111", "555-123-4567", "2023-05-01"
    alone = [card, phone, day, "41111111 11111111", "4111111111111111"]
    together = [(f"{card} 123", "{0} 123"), (f"{card} 12/27", "{0} 12/27"), (f"{phone} {day}", "{1} {2}"), (f"{card} {phone}", "{0} {1}"),
                (f"12 {card}", "12 {0}"), (f"{alone[3]} 123", "{3} 123"), (f"{alone[4]} 12/27", "{4} 12/27"), (f"{day} {card}", "{2} {0}")]
    rows = [r.text for r in pii.pseudonymise(frame(spark, [*alone, *[t for t, _ in together]]), "key").orderBy("doc_id").collect()]
    assert all(a != b for a, b in zip(alone, rows, strict=False))
    assert rows[len(alone):] == [form.format(*rows) for _, form in together]


def test_digits_are_permuted(spark):
    every = spark.range(1000).select(pii.permute_digits(F.lpad(F.col("id").cast("string"), 3, "0"), "key", "x").alias("p"))
    assert sorted(r.p for r in every.collect()) == [f"{i:03}" for i in range(1000)]


CHATS = [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]"), ("assistant", ""), ("user", None),
         ("assistant", " \\ \\\\[/INST\\] é🙂 <|endoftext|>\n"), ("system", "[[INST]]<</s>"), ("assistant", "?!")]


@pytest.mark.parametrize("turns", [CHATS, CHATS[:1], CHATS[3:4]])
def test_chats_read_back_exactly(spark, turns):
    rows = [(c, i, role, text) for c in (1, None) for i, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    formatted = chat.format_conversations(df, chat.tokenizer_definition())
    for r in formatted.collect():
        assert chat.parse(r.formatted) == [(role, text or "") for role, text in turns]
        loss = [chat.unescape(r.formatted[a:b]) for a, b in r.loss_spans]
        assert loss == [text for role, text in turns if role == "assistant" and text]
        assert len(r.token_ids) == len(r.loss_mask) and (1 in r.loss_mask) == bool(loss)
    assert {r.n_turns for r in chat.digests(formatted).collect()} == {len(turns)}
    assert chat.digests(chat.format_conversations(df.limit(0), chat.tokenizer_definition())).count() == 0


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert decontaminate.find_leaks(empty, items).count() == 0
    assert line_dedup.remove_repeated_passages(empty).count() == 0
    assert near_dedup.classes(empty).count() == 0
    assert near_dedup.keep_one_of_each(empty).count() == 0
    assert packing.pack_documents(empty, packing.tokenizer_definition()).count() == 0
    assert pii.pseudonymise(empty, "key").count() == 0
    assert fingerprints.signatures(empty, ["doc_id"]).count() == 0


def test_near_copies_recall_against_all_pairs(spark):
    """Every two texts whose weighted bags are 0.8 alike share a class, however the rows are spread over partitions."""
    draw = random.Random(11)
    texts = []
    for family in range(40):
        base = prose(500 + family, 150)
        for copy in range(4):
            words = list(base)
            for at in draw.sample(range(150), copy * draw.randint(0, 2)):
                words[at] = "edited"
            texts.append(" ".join(words))
    docs = frame(spark, texts)
    split, whole = ({(r.a, r.b): (r.bands, r.steps) for r in near_dedup.signatures(near_dedup._keyed(d)).collect()}
                    for d in (docs.repartition(40), docs.coalesce(1)))
    assert split == whole and len(split) == len(set(texts))
    counted = [near_dedup._counted(*near_dedup._shingles(pa.array([text]))) for text in texts]
    documents, bags = Counter(v for value, _, _ in counted for v in value.tolist()), []
    keys = {r.doc_id: (r.key.a, r.key.b) for r in near_dedup._keyed(docs).collect()}
    for i, (value, _, count) in enumerate(counted):
        steps = near_dedup.rarity_steps(np.array([documents[v] for v in value.tolist()]), len(texts))
        assert split[keys[i]][1] == steps.tobytes()
        bags.append(dict(zip(value.tolist(), near_dedup.weights(steps, count).tolist(), strict=True)))
    alike = [(i, j) for i in range(len(texts)) for j in range(i) if i // 4 == j // 4
             for both in [sum(min(w, bags[j].get(v, 0)) for v, w in bags[i].items())]
             if both >= 0.8 * (sum(bags[i].values()) + sum(bags[j].values()) - both)]
    split, whole = ({r.doc_id: r.class_id for r in near_dedup.classes(d).collect()} for d in (docs.repartition(40), docs.coalesce(1)))
    assert split == whole
    found = [split[i] == split[j] for i, j in alike]
    assert len(found) > 60 and np.mean(found) >= 0.98
    assert all(i // 4 == c // 4 for i, c in split.items())


def rare_pairs():
    """Two pairs of texts that share 162 and 172 shingles and have 20 of their own, among others.

    The first pair is 0.802 alike if all shingles weigh the same, and 0.798 as two documents have the shared ones.
    """
    def pair(seed, shared):
        return [" ".join([*prose(seed, shared + 4), *prose(seed + i, 20)]) for i in (1, 2)]

    return [*pair(1000, 162), *pair(2000, 172), *[" ".join(prose(i, 6)) for i in range(396)]]


def test_rare_shingles_weigh_by_their_documents(spark):
    classes = {r.doc_id: r.class_id for r in near_dedup.classes(frame(spark, rare_pairs())).collect()}
    assert [classes[i] for i in range(4)] == [0, 1, 2, 2]


def test_pipeline_keeps_texts_whose_own_shingles_are_rarer(spark):
    kept = corpus_pipeline.remove_near_copies(spark, frame(spark, rare_pairs()), "")
    assert sorted(r.doc_id for r in kept.where("doc_id < 4").collect()) == [0, 1, 2]
