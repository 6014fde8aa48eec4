"""Group near-duplicate documents: consistent weighted sampling over TF-IDF shingles.

Texts that are equal are one text from the start. Every text becomes a bag of five-word
shingles, weighted by their count and by how few documents have them. Improved consistent
weighted sampling draws a signature of samples that agree as often as the bags are similar.
Signatures are cut into bands; texts that share a band are candidates.

Every shingle's documents are counted. Texts are dealt into groups by hash; each group sends its
distinct shingles to the tasks that count a range of hashes, and gets their rarities back.

A bucket of candidates is not expanded into pairs at once. Each bucket picks a hub, the member
with the most neighbours; every member is compared with it by the exact weighted Jaccard
similarity, and links join texts into classes. Buckets that still hold several classes are
then compared completely, in blocks: a task multiplies the bags of two blocks as matrices and
returns only the links that join classes. So any two texts in a bucket have been compared, or are of one class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import SHINGLE_WORDS, coded_words, free_name, row_key, slices
from tessera.session import ship_python_code
from tessera.sinks.tables import stored

SIMILARITY = 0.8
BANDS, BAND_SAMPLES = 20, 5
# Texts of a block, and shingles that are multiplied at a time.
BLOCK_TEXTS = 1000
BLOCK_SHINGLES = 2048
# A shingle of one document weighs this much more than one that all have. A wide range would split
# large groups of near copies: their shared shingles are common because the group is large.
RARITY = 0.25
# Rarity is rounded to so many steps, less than a doubling of the documents each in corpora of up to 2^32.
STEPS = 32
# Bytes of the texts taken at a time, and of a group of texts whose shingles are counted together.
BAG_BYTES = 1 << 18
GROUP_BYTES = 1 << 22
# A shingle's hash shares 64 bits with the number of its text in its Arrow batch, which has far fewer than 2^20 rows.
HASH_BITS = 44
DRAWS = 1 << 12
BROADCAST_KEYS = 1_000_000
GROUPED = "a bigint, b bigint, text string, n bigint"
COUNTED = "part int, range int, value binary, n binary"
RATED = "part int, range int, steps binary"
SIGNED = "a bigint, b bigint, bands array<bigint>, steps binary"


def _shingles(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of some texts, in order, and the number of the text each is from."""
    import xxhash

    known, codes, ends = coded_words(pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts, ""))))
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, known.to_numpy(zero_copy_only=False)), np.uint64, len(known))[codes]
    owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    n = max(0, len(words) - SHINGLE_WORDS + 1)
    value = np.zeros(n, np.uint64)
    for k in range(SHINGLE_WORDS):
        value = (value ^ words[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
    whole = owner[:n] == owner[SHINGLE_WORDS - 1:SHINGLE_WORDS - 1 + n]
    return value[whole], owner[:n][whole]


def _bags(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Batches in parts, each with its texts' distinct shingles: hashes, text numbers and counts."""
    for whole in batches:
        for batch in slices(whole, column, BAG_BYTES):
            yield batch, *_counted(*_shingles(batch.column(column)))


def _counted(value: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (owner, value) pairs in order, with their counts; of a hash, the upper ``HASH_BITS`` are kept."""
    owners, bits = np.uint64(64 - HASH_BITS), np.uint64(HASH_BITS)
    both = np.sort((owner.astype(np.uint64) << bits) | (value >> owners))
    first = np.flatnonzero(np.r_[True, both[1:] != both[:-1]][:len(both)])
    both = both[first]
    return both & np.uint64((1 << HASH_BITS) - 1), (both >> bits).astype(np.int64), np.diff(np.r_[first, len(value)])


def rarity_steps(documents: np.ndarray, total: int) -> np.ndarray:
    """How rare shingles are that so many of ``total`` documents have: from 0 (all) to ``STEPS`` (one), by the logarithm."""
    return np.rint(STEPS * (1 - np.log(documents) / np.log(max(total, 2)))).astype("u1")


def weights(steps: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Shingle weights: the count in the text, times one plus the share of ``RARITY`` that ``steps`` give."""
    return (1 + RARITY / STEPS * steps) * count


def _cut(values: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
    """The bytes of ``values``, cut into pieces that end there."""
    offsets = np.r_[0, ends].astype("i4") * np.int32(values.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _once(texts: pa.Table) -> pa.Table:
    """One row of each text, with the number ``n`` of its documents."""
    found = texts.append_column("at", pa.array(np.arange(len(texts)))).group_by(["a", "b"]).aggregate([("at", "min"), ("n", "sum")])
    return texts.take(found["at_min"]).set_column(texts.column_names.index("n"), "n", found["n_sum"])


def signatures(documents: DataFrame) -> DataFrame:
    """(a, b, bands, steps) for every different text that has shingles; a and b are the fields of its key.

    ``steps`` has a byte for each distinct shingle, in the order of ``_counted``: its rarity among all documents.
    """
    size = documents.agg(F.count("*").alias("n"), F.sum(F.octet_length("text") + 16).alias("bytes")).first()
    total, parts = size["n"], (size["bytes"] or 0) // GROUP_BYTES + 1
    # What is left of a hash within its range takes 32 bits or fewer.
    low = np.uint64(HASH_BITS - max(HASH_BITS - 32, (parts >> 2).bit_length()))
    ready = []

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _once(pa.Table.from_batches([batch])).combine_chunks().to_batches()

    def bags(texts: pa.Table) -> list:
        return list(_bags(_once(texts).combine_chunks().to_batches(), texts.column_names.index("text")))

    def count(texts: pa.Table) -> pa.Table:
        found = bags(texts)
        value, at = np.unique(np.concatenate([v for _, v, _, _ in found]), return_inverse=True)
        n = np.bincount(at, np.concatenate([batch["n"].to_numpy()[owner] for batch, _, owner, _ in found]), len(value))
        ranges, first = np.unique(value >> low, return_index=True)
        ends = np.r_[first[1:], len(value)][:len(first)]
        return pa.table([pa.array(np.full(len(ends), texts["part"][0].as_py(), "i4")), pa.array(ranges.astype("i4")),
                         _cut((value & ((np.uint64(1) << low) - np.uint64(1))).astype("u4"), ends), _cut(n.astype("u4"), ends)],
                        names=["part", "range", "value", "n"])

    def rate(shingles: pa.Table) -> pa.Table:
        value, n = (np.frombuffer(b"".join(shingles[c].to_pylist()), "u4") for c in ("value", "n"))
        _, at = np.unique(value, return_inverse=True)
        ends = np.cumsum(pc.binary_length(shingles["value"]).to_numpy()) // 4
        return shingles.select(["part", "range"]).append_column("steps", _cut(rarity_steps(np.bincount(at, n)[at], total), ends))

    def sign(texts: pa.Table, rated: pa.Table) -> pa.Table:
        if not ready:
            ready.append(Sampler())
        found, steps = bags(texts), np.frombuffer(b"".join(rated.sort_by("range")["steps"].to_pylist()), "u1")
        at, start, signed = np.unique(np.concatenate([v for _, v, _, _ in found]), return_inverse=True)[1], 0, []
        for batch, value, owner, count in found:
            step, start = steps[at[start:start + len(value)]], start + len(value)
            owners, bands = ready[0].bands(value, owner, step, count)
            rows = batch.select(["a", "b"]).take(pa.array(owners))
            signed.append(pa.table([*rows.columns, pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
                                    _cut(step, np.searchsorted(owner, owners, "right"))], names=["a", "b", "bands", "steps"]))
        return pa.concat_tables(signed)

    texts = documents.select("key.*", "text", F.lit(1).cast("bigint").alias("n")).mapInArrow(thin, GROUPED) \
        .withColumn("part", F.pmod("a", F.lit(parts)).cast("int"))
    rated = texts.groupBy("part").applyInArrow(count, COUNTED).groupBy("range").applyInArrow(rate, RATED)
    return texts.groupBy("part").cogroup(rated.groupBy("part")).applyInArrow(sign, SIGNED)


class Sampler:
    """Draws signatures. Shingles take their variates from a table, by hash; hashes decide between equals."""

    def __init__(self, seed: int = 20, bands: int = BANDS, band_samples: int = BAND_SAMPLES):
        self.band_samples, samples = band_samples, bands * band_samples
        draw = np.random.default_rng(seed)
        self.r = draw.gamma(2, 1, (samples, DRAWS))
        self.log_c = np.log(draw.gamma(2, 1, (samples, DRAWS)))
        self.shift = draw.random((samples, DRAWS))
        self.odd = draw.integers(0, 1 << 63, samples, np.uint64) * np.uint64(2) + np.uint64(1)
        # For shingles that a text has once: a row for each step of rarity.
        log_weight = np.log(weights(np.arange(STEPS + 1), 1))[:, None]
        self.usual = np.stack([self._rank(i, slice(None), log_weight).ravel() for i in range(samples)])

    def _rank(self, i: int, at, log_weight) -> np.ndarray:
        """The sampled values as integers of the same order."""
        r, shift = self.r[i, at], self.shift[i, at]
        value = self.log_c[i, at] - r * (np.floor(log_weight / r + shift) - shift + 1)
        bits = value.astype(np.float32).view(np.uint32)
        return np.where(bits >> 31, ~bits, bits | np.uint32(1 << 31))

    def bands(self, value: np.ndarray, owner: np.ndarray, steps: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The owners that have a shingle, and for each a row of band hashes."""
        first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]][:len(owner)])
        often, row = np.flatnonzero(count > 1), steps.astype(np.int64) * DRAWS
        log_often = np.log(weights(steps[often], count[often]))
        out = np.zeros((len(first), len(self.odd) // self.band_samples), np.uint64)
        for i in range(len(self.odd) if len(first) else 0):
            mixed = value * self.odd[i]
            at = (mixed >> np.uint64(65 - DRAWS.bit_length())).astype(np.int64)
            rank = self.usual[i][row + at]
            rank[often] = self._rank(i, at[often], log_often)
            rank = (rank.astype(np.uint64) << np.uint64(32)) | ((mixed >> np.uint64(18)) & np.uint64(0xFFFFFFFF))
            band = out[:, i // self.band_samples]
            band ^= np.minimum.reduceat(rank, first)
            band *= np.uint64(0x9E3779B97F4A7C15)
            band ^= band >> np.uint64(31)
        return owner[first], out


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", row_key(F.col("text")))


def _buckets(texts: DataFrame, bands: str) -> DataFrame:
    """(key, bucket) for each element of the column ``bands`` that a text shares with another one."""
    rows = texts.select("key", F.posexplode(bands).alias("band", "hash")).select("key", F.xxhash64("band", "hash").alias("bucket"))
    shared = rows.groupBy("bucket").count().where("count > 1").select("bucket")
    return stored(rows.join(shared, "bucket", "left_semi"), "buckets")


def _similar(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """The pairs (a, b) of keys whose bags have a weighted Jaccard similarity of ``SIMILARITY`` or more."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for row in range(batch.num_rows):
                v, w, x, y = (np.frombuffer(batch.column(i)[row].as_buffer(), t) for i, t in ((2, "u8"), (3, "f4"), (4, "u8"), (5, "f4")))
                _, i, j = np.intersect1d(v, x, assume_unique=True, return_indices=True)
                both = np.minimum(w[i], y[j]).sum(dtype=float)
                keep.append(both >= SIMILARITY * (w.sum(dtype=float) + y.sum(dtype=float) - both))
            yield pa.RecordBatch.from_arrays([batch.column(i).filter(pa.array(keep, pa.bool_())) for i in (0, 1)], names=["a", "b"])

    one, other = (bags.select(F.col("key").alias(k), F.col("value").alias(f"{k}_value"), F.col("weight").alias(f"{k}_weight"))
                  for k in "ab")
    return pairs.join(one, "a").join(other, "b").select("a", "b", "a_value", "a_weight", "b_value", "b_weight") \
        .mapInArrow(compare, "a struct<a:bigint,b:bigint>, b struct<a:bigint,b:bigint>")


def joining_links(owner: np.ndarray, value: np.ndarray, weight: np.ndarray, root: np.ndarray, left: np.ndarray) -> list[tuple[int, int]]:
    """Links between similar texts of different classes, as few as join those classes.

    Text ``owner[i]`` has the shingle ``value[i]`` with ``weight[i]``. ``root`` numbers each
    text's class; texts where ``left`` is true are compared with the others, or with each other if all are.
    """
    # What two texts share of a shingle is the lower weight: the sum of the steps that both reach.
    order = np.lexsort((weight, value))
    new_value = np.diff(value[order], prepend=~value[order[:1]]) != 0
    step = np.cumsum(new_value | (np.diff(weight[order], prepend=0) != 0)) - 1
    first = np.flatnonzero(np.diff(step, prepend=-1))
    rise = np.where(new_value[first], weight[order][first], np.diff(weight[order][first].astype(float), prepend=0))
    lowest = np.maximum.accumulate(np.where(new_value[first], np.arange(len(first)), 0))[step]
    reached = step - lowest + 1
    text = np.repeat(owner[order], reached)
    column = np.repeat(lowest - np.cumsum(reached) + reached, reached) + np.arange(reached.sum())
    shared = np.bincount(column, minlength=len(first)) > 1
    text, column = text[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    by_column, rise = np.argsort(column, kind="stable"), rise[shared]
    text, column = text[by_column], column[by_column]
    one, other = np.flatnonzero(left), np.flatnonzero(~left) if not left.all() else np.arange(len(left))
    both = np.zeros((len(one), len(other)))
    for at in range(0, len(rise), BLOCK_SHINGLES):
        some = slice(*np.searchsorted(column, (at, at + BLOCK_SHINGLES)))
        has = np.zeros((len(left), min(BLOCK_SHINGLES, len(rise) - at)))
        has[text[some], column[some] - at] = 1
        both += (has[one] * rise[at:at + BLOCK_SHINGLES]) @ has[other].T
    total = np.bincount(owner, weight, len(left))
    i, j = np.nonzero((both >= SIMILARITY * (total[one][:, None] + total[other] - both)) & (root[one][:, None] != root[other]))
    i, j = one[i], other[j]
    _, each = np.unique(np.minimum(root[i], root[j]) * len(left) + np.maximum(root[i], root[j]), return_index=True)
    parent, links = list(range(len(left))), []

    def top(k: int) -> int:
        while parent[k] != k:
            parent[k] = k = parent[parent[k]]
        return k

    for a, b in zip(i[each].tolist(), j[each].tolist(), strict=True):
        if top(root[a]) != top(root[b]):
            parent[top(root[a])] = top(root[b])
            links.append((a, b))
    return links


def _compared_in_blocks(members: DataFrame, bags: DataFrame) -> DataFrame:
    """Links (a, b) that join the classes of each bucket; ``members`` has bucket, key, root and the bucket's size."""
    blocks = F.ceil(F.col("size") / BLOCK_TEXTS).cast("int")
    block = F.pmod(F.xxhash64("key", "bucket"), blocks).cast("int")
    dealt = members.select("bucket", "key", "root", block.alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("with")) \
        .select("bucket", "key", F.xxhash64("root").alias("root"), "block", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))

    def compare(texts: pd.DataFrame) -> pd.DataFrame:
        value = [np.frombuffer(v, "u8") for v in texts["value"]]
        owner = np.repeat(np.arange(len(texts)), [len(v) for v in value])
        links = joining_links(owner, np.concatenate(value), np.frombuffer(b"".join(texts["weight"]), "f4"),
                              np.unique(texts["root"], return_inverse=True)[1], (texts["block"] == texts["low"]).to_numpy())
        ends = texts[["a", "b"]].to_numpy()
        return pd.DataFrame([[*ends[i], *ends[j]] for i, j in links], columns=["aa", "ab", "ba", "bb"], dtype="int64")

    found = dealt.join(bags, "key").select("bucket", "low", "high", "block", "root", "key.a", "key.b", "value", "weight") \
        .groupBy("bucket", "low", "high").applyInPandas(compare, "aa bigint, ab bigint, ba bigint, bb bigint")
    return found.select(F.struct(F.col("aa").alias("a"), F.col("ab").alias("b")).alias("a"),
                        F.struct(F.col("ba").alias("a"), F.col("bb").alias("b")).alias("b"))


def connected(links: DataFrame) -> DataFrame:
    """(key, root) for every key in ``links`` (a, b); keys share a root if links connect them.

    In each step every key joins its lowest neighbour, in an order that each step shuffles
    anew, and links are redrawn between what is left. Steps grow with the logarithm of the
    longest chain, and the links that they carry shrink.
    """
    edges = stored(links.where("a != b").distinct(), "edges")
    roots = edges.select(F.col("a").alias("key"), F.col("b").alias("root")).limit(0)
    step = 0
    while not edges.isEmpty():
        def rank(name: str, step: int = step) -> Column:
            return F.struct(F.xxhash64(name, F.lit(step)).alias("rank"), F.col(name).alias("key"))

        near = edges.union(edges.select("b", "a")).groupBy("a").agg(F.min(rank("b")).alias("b"))
        joined = stored(near.select(F.col("a").alias("key"), F.least(rank("a"), "b")["key"].alias("root")), "joined")
        onward = joined.select(F.col("key").alias("root"), F.col("root").alias("next"))
        roots = joined if not step else stored(
            roots.join(onward, "root", "left").select("key", F.coalesce("next", "root").alias("root")), "roots")
        ends = [joined.select(F.col("key").alias(k), F.col("root").alias(f"{k}_root")) for k in "ab"]
        edges = stored(edges.join(ends[0], "a").join(ends[1], "b").where("a_root != b_root").select(
            F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b")).distinct(), "edges")
        step += 1
    return roots


def near_classes(documents: DataFrame) -> DataFrame:
    """(key, root) for every text that is linked to a different one; ``key`` is ``row_key(text)``."""
    ship_python_code()
    texts = _keyed(documents)
    signed = stored(signatures(texts).withColumn("key", F.struct("a", "b")).drop("a", "b"), "signed")
    buckets = _buckets(signed, "bands")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, value, owner, count in _bags(batches, 1):
            steps = np.frombuffer(b"".join(batch.column(2).to_pylist()), "u1")
            ends = np.searchsorted(owner, np.arange(batch.num_rows), "right")
            yield pa.RecordBatch.from_arrays([batch.column(0), _cut(value, ends), _cut(weights(steps, count).astype("f4"), ends)],
                                             names=["key", "value", "weight"])

    involved = stored(buckets.select("key").distinct(), "involved")
    if involved.count() <= BROADCAST_KEYS:  # else all texts are shuffled to find a few
        involved = F.broadcast(involved)
    one_each = texts.select("key", "text").join(involved, "key", "left_semi").dropDuplicates(["key"]) \
        .join(signed.select("key", "steps").join(involved, "key", "left_semi"), "key")
    bags = stored(one_each.mapInArrow(weigh, "key struct<a:bigint,b:bigint>, value binary, weight binary"), "bags")

    # Edited copies are often like the original, but not like each other. Of all of them, the original
    # shares the most buckets with others, so the member with the most neighbours is the first hub.
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size"))
    neighbours = buckets.join(sizes, "bucket").groupBy("key").agg(F.sum("size").alias("neighbours"))
    hubs = buckets.join(neighbours, "key").groupBy("bucket") \
        .agg(F.max_by("key", F.struct("neighbours", F.xxhash64("key", "bucket"))).alias("hub"))
    others = buckets.join(hubs, "bucket").where("key != hub")
    pairs = others.select(F.least("key", "hub").alias("a"), F.greatest("key", "hub").alias("b")).distinct()
    roots = connected(stored(_similar(pairs, bags), "similar"))
    more = stored(_compared_in_blocks(_mixed(buckets, roots), bags), "joining")
    return roots if more.isEmpty() else connected(roots.select(F.col("key").alias("a"), F.col("root").alias("b")).union(more))


def _mixed(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The members (bucket, key) of buckets with several classes, with their root and the bucket's size."""
    members = stored(members.join(roots, "key", "left").select("bucket", "key", F.coalesce("root", "key").alias("root")), "members")
    mixed = members.groupBy("bucket").agg(F.count("*").alias("size"), F.min("root").alias("least"), F.max("root").alias("most")) \
        .where("least != most").select("bucket", "size")
    return members.join(mixed, "bucket")


def classes(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id and class_id, the least doc_id of its near duplicates.

    Equal texts share a class, null and empty texts among them. Texts of fewer than five
    words have no shingle and match only their equals.
    """
    keys, chosen = _chosen(documents)
    return keys.join(chosen.select("key", F.col("first.doc_id").alias("class_id")), "key").select("doc_id", "class_id")


def _chosen(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each document's (doc_id, key), and for each key the first document of its class."""
    keys = stored(_keyed(documents).select("doc_id", "key"), "keys")
    texts = keys.groupBy("key").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "key")).alias("first")) \
        .join(near_classes(documents), "key", "left").withColumn("root", F.coalesce("root", "key"))
    texts = stored(texts, "texts")
    return keys, texts.select("key", "root").join(texts.groupBy("root").agg(F.min("first").alias("first")), "root")


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each class of near duplicates: the one with the least doc_id."""
    name, first = free_name(documents, "text_key"), free_name(documents, "first_id")
    chosen = _chosen(documents)[1].where("key = first.key").select(F.col("key").alias(name), F.col("first.doc_id").alias(first))
    return documents.withColumn(name, row_key(F.coalesce("text", F.lit("")))).join(stored(chosen, "chosen"), name) \
        .where(F.col("doc_id").eqNullSafe(F.col(first))).dropDuplicates([name]).select(*documents.columns)
