"""Find benchmark items inside documents: size-partitioned MinHash containment search.

A short item inside a long document has a tiny Jaccard similarity with it, so the search
is for containment: the share of the item's five-word shingles that the document has.
Items are partitioned by their number of shingles. Each partition has its own sketch
size, just large enough that an item contained to the threshold must share at least one
of its smallest MinHash values with the document. A document that has any value of an
item's sketch is a candidate; candidates are then compared shingle by shingle, as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import SHINGLE_WORDS, free_name, hashed, positions, row_key, shingle_hashes, words
from tessera.sinks.tables import stored

CONTAINMENT = 0.8
BROADCAST_SKETCH_ROWS = 2_000_000


def _shingle_texts(tokens: str) -> Column:
    """Distinct shingles of a column of words; an expression would be split anew for each shingle."""
    return F.array_distinct(F.transform(positions(F.size(tokens) - (SHINGLE_WORDS - 1)),
                                        lambda i: F.array_join(F.slice(tokens, i + 1, SHINGLE_WORDS), " ")))


def sketches(items: DataFrame, threshold: float = CONTAINMENT) -> DataFrame:
    """One row (item_id, value) for each MinHash value in an item's sketch.

    An item with q shingles that is contained to ``threshold`` misses at most
    (1 - threshold) q of them, so one more value than that always includes a shared one.
    The partition with q from 2^c to 2^(c+1) - 1 uses the count for its largest q.
    """
    h = items.select("item_id", hashed(words(F.col("text"))).alias("h"))
    s = h.select("item_id", F.array_distinct(shingle_hashes(F.col("h"))).alias("s")).where(F.size("s") > 0)
    largest = F.pow(F.lit(2.0), F.floor(F.log2(F.size("s"))) + 1) - 1
    keep = F.floor(largest * (1 - threshold) + 1e-9).cast("int") + 1
    return s.select("item_id", F.explode(F.slice(F.sort_array("s"), F.lit(1), keep)).alias("value"))


def find_leaks(documents: DataFrame, items: DataFrame, threshold: float = CONTAINMENT) -> DataFrame:
    """Documents that contain an item: (doc_id, item_id, item_shingles, shared_shingles, containment).

    One row for each distinct document (id and text) and item with a containment of at
    least ``threshold``. Items and documents with fewer than five words have no shingle
    and are never matched; null texts count as empty. Items that repeat an id are
    separate items of that id, and the best of them counts.
    """
    return _leaks(documents, items, threshold).select(
        "doc_id", "item_id", "item_shingles", "shared_shingles", "containment").distinct()


def _leaks(documents: DataFrame, items: DataFrame, threshold: float) -> DataFrame:
    items = items.select(F.col("item_id"), F.col("text"))
    docs = documents.select("doc_id", "text").withColumn("key", row_key(F.col("doc_id"), F.col("text")))
    sketch = stored(sketches(items, threshold).distinct(), "sketches")
    # The outer form keeps Spark from testing each array's size first, which would build it twice.
    found = docs.select("key", hashed(words(F.col("text"))).alias("h")) \
        .select("key", F.explode_outer(shingle_hashes(F.col("h"))).alias("value"))
    if sketch.count() <= BROADCAST_SKETCH_ROWS:
        sketch = F.broadcast(sketch)
    candidates = stored(found.join(sketch, "value").select("key", "item_id").distinct(), "candidates")

    item_texts = items.select("item_id", words(F.col("text")).alias("w")) \
        .select("item_id", _shingle_texts("w").alias("item"))
    flagged = docs.join(candidates.select("key").distinct(), "key", "left_semi").dropDuplicates(["key"]) \
        .select("key", "doc_id", words(F.col("text")).alias("w")) \
        .select("key", "doc_id", _shingle_texts("w").alias("doc"))
    # An item without an id still matches its own candidates.
    same = F.col("c.item_id").eqNullSafe(F.col("i.item_id"))
    pairs = candidates.alias("c").join(item_texts.alias("i"), same).select("c.key", "c.item_id", "i.item")
    return pairs.join(flagged, "key") \
        .select("key", "doc_id", "item_id", F.size("item").alias("item_shingles"),
                F.size(F.array_intersect("item", "doc")).alias("shared_shingles")) \
        .withColumn("containment", F.col("shared_shingles") / F.greatest(F.col("item_shingles"), F.lit(1))) \
        .where(F.col("containment") >= threshold) \
        .groupBy("key", "doc_id", "item_id") \
        .agg(F.max_by(F.struct("item_shingles", "shared_shingles", "containment"),
                      F.struct("containment", "item_shingles")).alias("best")) \
        .select("key", "doc_id", "item_id", "best.*")


def remove_leaks(documents: DataFrame, items: DataFrame, threshold: float = CONTAINMENT) -> DataFrame:
    """``documents`` without those that contain an item; all other rows and columns stay as they are."""
    name = free_name(documents, "leak_key")
    leaks = stored(_leaks(documents, items, threshold).select(F.col("key").alias(name)).distinct(), "leaks")
    return documents.withColumn(name, row_key(F.col("doc_id"), F.col("text"))) \
        .join(leaks, name, "left_anti").drop(name)
