"""Text fingerprints whose agreement estimates the generalised Jaccard similarity.

A text is a set of words weighted by their counts. Consistent weighted sampling draws,
for each sample and word, two gamma variates r and c and a uniform b from the word's
hash. With t = floor(ln w / r + b), the word's value is ln c - r (t - b + 1), and the
smallest value over a text's words is the sample. Two texts have the same sample with a
probability of sum(min(w1, w2)) / sum(max(w1, w2)).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import hashed, positions, words

SAMPLES = 24


def _sample(term: Column, log_weight: Column, number: int) -> Column:
    a, b = F.xxhash64(term, F.lit(2 * number)), F.xxhash64(term, F.lit(2 * number + 1))

    def uniform(bits: Column, shift: int) -> Column:
        return (F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << 24) - 1)) + F.lit(0.5)) * F.lit(2.0 ** -24)

    r = -F.ln(uniform(a, 0) * uniform(a, 24))
    c = -F.ln(uniform(b, 0) * uniform(b, 24))
    shift = F.shiftrightunsigned(a, 48) * F.lit(2.0 ** -16)
    return F.ln(c) - r * (F.floor(log_weight / r + shift) - shift + 1)


def signatures(texts: DataFrame, keys: list[str], text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """One row for each value of ``keys``: the keys and ``signature``, an array of samples.

    ``keys`` must tell the rows apart. Texts without a word (null, empty, blank) have a
    signature of zeros. Texts with equal words in any order have equal signatures.
    """
    order = texts.select(*keys, F.sort_array(hashed(words(F.col(text)))).alias("_h"))
    # In sorted order each word is one run; its length is the word's count.
    ends = order.withColumn("_e", F.filter(positions(F.size("_h")), lambda i: ~F.get("_h", i).eqNullSafe(F.get("_h", i + 1))))
    terms = ends.select(*keys, F.explode_outer(F.transform("_e", lambda e, i: F.struct(
        F.get("_h", e).alias("term"), (e - F.when(i > 0, F.get("_e", i - 1)).otherwise(-1)).alias("count")))).alias("_t")) \
        .select(*keys, F.col("_t.term").alias("_term"), F.ln(F.col("_t.count").cast("double")).alias("_w"))
    least = [F.min(_sample(F.col("_term"), F.col("_w"), i)) for i in range(samples)]
    # A sample is told by its value alone, so 32 bits of the value's hash stand for it.
    return terms.groupBy(*keys).agg(F.array(*[
        F.coalesce(F.when(m.isNotNull(), F.xxhash64(m).bitwiseAND(F.lit(0xFFFFFFFF))), F.lit(0)) for m in least
    ]).alias("signature"))


def as_text(signature: Column) -> Column:
    """A signature as hexadecimal text, eight digits for each sample."""
    return F.array_join(F.transform(signature, lambda s: F.lpad(F.lower(F.hex(s)), 8, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """The share of samples on which two signatures agree (0 to 1)."""
    pairs = F.zip_with(one, other, lambda a, b: (a == b).cast("int"))
    return F.aggregate(pairs, F.lit(0), lambda n, x: n + x) / F.size(one)
