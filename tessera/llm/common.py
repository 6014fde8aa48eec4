"""Words, shingles, row keys and stored tables shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SHINGLE_WORDS = 5
FREQUENT_KEYS = 100_000
SLICE_BYTES = 1 << 23
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
VISIBLE_BYTES = {chr(b): b for b in _PRINTABLE} | {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}


def words(text: Column) -> Column:
    """Lower-case words of a text, split at white space; null and blank texts have none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), "")


def hashed(items: Column) -> Column:
    """A 64-bit hash of each element."""
    return F.transform(items, lambda w: F.xxhash64(w))


def shingle_hashes(word_hashes: Column, size: int = SHINGLE_WORDS) -> Column:
    """A 64-bit hash of every run of ``size`` words, in order; shorter texts have none.

    ``word_hashes`` should be a column of the input, not an expression: it is read once
    for each word of a run.
    """
    return F.transform(positions(F.size(word_hashes) - (size - 1)),
                       lambda i: F.xxhash64(*[F.get(word_hashes, i + k) for k in range(size)]))


def positions(count: Column) -> Column:
    """0, 1, ... up to ``count`` (exclusive); empty if ``count`` is not positive."""
    return F.slice(F.sequence(F.lit(0), F.greatest(count, F.lit(1))), F.lit(1), F.greatest(count, F.lit(0)))


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not use yet, in any letter case."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name += "_"
    return name


def row_key(*columns: Column) -> Column:
    """A 128-bit key of some columns: rows have equal keys only if they are equal there.

    Documents are identified by id and text together, so that null and repeated ids do
    not mix different texts.
    """
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *columns[::-1]).alias("b"))


def token_bytes(token: str) -> bytes:
    """The bytes that a token of a byte-level vocabulary stands for.

    Vocabulary files write every byte as a visible character: printable Latin-1 ones as
    themselves, the others as the characters from U+0100 on.
    """
    return bytes(map(VISIBLE_BYTES.__getitem__, token))


def slices(batch: pa.RecordBatch, column: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose texts in ``column`` take about ``size`` bytes, longer texts by themselves."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part, start = np.cumsum(lengths) // size, 0
    for end in [*np.flatnonzero(np.diff(part)) + 1, batch.num_rows]:
        if end > start:
            yield batch.slice(start, end - start)
        start = end
    pa.default_memory_pool().release_unused()  # Python workers live on, also while other tasks need the memory


def coded_words(lists: pa.ListArray) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """The distinct words of some texts; each text's words as positions among them, in a row; where each text ends.

    What a word needs is then worked out once for all its places. Empty words are left out.
    """
    coded = lists.flatten().dictionary_encode()
    codes, ends = coded.indices.to_numpy(), lists.offsets.to_numpy()[1:] - lists.offsets[0].as_py()
    blank = pc.index(coded.dictionary, "").as_py()
    if blank >= 0:
        keep = codes != blank
        codes, ends = codes[keep], np.r_[0, np.cumsum(keep)][ends]
    return coded.dictionary, codes, ends


def with_fields(schema: StructType, fields: str) -> StructType:
    """``schema`` followed by the fields of a DDL text."""
    return StructType([*schema.fields, *StructType.fromDDL(fields).fields])


def join_counted(rows: DataFrame, lookup: DataFrame, key: str, count: str, total: int) -> DataFrame:
    """``rows`` joined with ``lookup``, which has one row per ``key``, however often rows repeat a key.

    ``count`` is the column of ``lookup`` that says how many of the ``total`` rows have the
    key. Keys of more than one row in ``FREQUENT_KEYS`` are fewer than that, so they are
    broadcast; all others are joined by a shuffle, in which none of them weighs much.
    """
    frequent = F.col(count) > total / FREQUENT_KEYS
    often = lookup.where(frequent)
    rest = rows.join(F.broadcast(often.select(key)), key, "left_anti")
    return rows.join(F.broadcast(often), key).unionByName(rest.join(lookup.where(~frequent), key))
