"""Ordered sequences per key (a user's visits, a partition's records), skew-safe.

Analytic windows partitioned by a key put the whole key in one task. When one key holds
a large share of all rows (a load-test account, a flooded partition), that task does
the work of the job. These operators split such *hot* keys into time chunks:

1. ``measure_hot_keys`` counts rows per key in one partially aggregated job. Keys holding
   more than ``hot_share`` of all rows (and at least ``min_hot_rows``) are hot; there are at
   most 1/hot_share of them, so their layout is brought to the driver and broadcast.
   Without hot keys the operators plan a single window per key.
2. A hot key's rows are cut into chunks of about ``target_rows`` rows each, at quantiles of
   their order, so bursts are split as well as steady traffic, and so are rows of equal
   times; other keys form a single chunk. Windows are then partitioned by (key, chunk).
3. What crosses a chunk boundary is carried by small per-chunk tables: row counts and
   sums for positions and running totals, the first or last rows of each chunk for
   neighbours. Those tables have one row (or k rows) per chunk and are windowed per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A key above 1e-5 of all rows (and above a million rows) is hot: at most 100,000 hot
# keys are broadcast (a few MB), and an ordinary key stays below max(1e6, 1e-5 * N) rows,
# about ten million rows at a trillion, in its window task. Hot keys are cut into
# chunks of about a million rows.
HOT_SHARE = 1e-5
MIN_HOT_ROWS = 1_000_000
TARGET_ROWS = 1_000_000
MAX_CHUNKS = 10_000
# Rows drawn for each chunk to find where it begins.
CHUNK_SAMPLES = 100


def measure_hot_keys(source: DataFrame, keys: list[str], order: list[str], hot_share: float = HOT_SHARE,
                     min_hot_rows: int = MIN_HOT_ROWS, target_rows: int = TARGET_ROWS) -> DataFrame | None:
    """Hot keys with their chunk layout (``*keys, _cuts``: the positions at which chunks begin), or None when none is hot.

    ``source`` may hold duplicate rows: the layout only shapes the chunks, and any chunking
    gives the same result. Cuts come from rows drawn by hash, at most ``MAX_CHUNKS`` times
    ``CHUNK_SAMPLES`` for a key.
    """
    stats = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    total = stats.agg(F.sum("_n")).scalar()
    threshold = F.greatest(F.lit(min_hot_rows).cast("double"), total * F.lit(hot_share))
    hot = stats.where(F.col("_n") > threshold)
    rows = hot.collect()
    if not rows:
        return None
    known = F.broadcast(source.sparkSession.createDataFrame(rows, hot.schema))
    chunks = F.least(F.lit(MAX_CHUNKS), F.greatest(F.lit(2), F.ceil(F.col("_n") / target_rows)))
    drawn = F.pmod(F.xxhash64(*order), F.lit(1 << 30)) < chunks * CHUNK_SAMPLES / F.col("_n") * (1 << 30)
    cuts = source.join(known, keys).where(drawn).groupBy(*keys).agg(
        F.first(chunks).cast("int").alias("_chunks"), F.sort_array(F.collect_list(F.struct(*order))).alias("_drawn"))
    cuts = cuts.select(*keys, F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.col("_chunks") - 1),
        lambda i: F.get("_drawn", F.floor(i * F.size("_drawn") / F.col("_chunks")).cast("int") - 1))).alias("_cuts"))
    return source.sparkSession.createDataFrame(cuts.collect(), cuts.schema)


def count_below(cuts: Column, position: Column, most: int = (1 << 30) - 1) -> Column:
    """How many of the sorted ``cuts`` (``most`` at most) lie below ``position``, by binary search."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(most.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(cuts, n + step - 1) < position, n + step).otherwise(n))


def assign_chunks(df: DataFrame, keys: list[str], order: list[str], hot_keys: DataFrame | None) -> DataFrame:
    """Add ``_hot`` and ``chunk``: 0 for ordinary keys, ranges of the order for the hot ones (from ``measure_hot_keys``)."""
    if hot_keys is None:
        return df.withColumn("chunk", F.lit(0)).withColumn("_hot", F.lit(False))
    return df.join(F.broadcast(hot_keys), keys, "left").withColumn("_hot", F.col("_cuts").isNotNull()) \
        .withColumn("chunk", F.when(F.col("_hot"), count_below(F.col("_cuts"), F.struct(*order), MAX_CHUNKS)).otherwise(0)).drop("_cuts")


def number_rows(df: DataFrame, keys: list[str], order: list[str], hot_keys: DataFrame | None,
                sums: tuple[str, ...] = ()) -> DataFrame:
    """Add ``pos`` (0-based rank per key in ``order``), ``key_rows`` and ``cum_<c>``.

    ``cum_<c>`` is the running sum of ``c`` up to and including the row, nulls skipped
    (0 before the first non-null). Without hot keys this is one window per key.
    """
    base = assign_chunks(df, keys, order, hot_keys)
    w = Window.partitionBy(*keys, "chunk").orderBy(*order)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = base.withColumn("_lrn", F.row_number().over(w) - 1)
    for c in sums:
        local = local.withColumn(f"_lcum_{c}", F.coalesce(F.sum(c).over(run), F.lit(0)))
    if hot_keys is None:
        out = local.withColumn("pos", F.col("_lrn")).withColumn(
            "key_rows", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
        for c in sums:
            out = out.withColumn(f"cum_{c}", F.col(f"_lcum_{c}"))
        return out.drop("_hot", "_lrn", *[f"_lcum_{c}" for c in sums])
    tot = base.groupBy(*keys, "chunk").agg(F.count(F.lit(1)).alias("_cn"),
                                           *[F.coalesce(F.sum(c), F.lit(0)).alias(f"_cs_{c}") for c in sums])
    before = Window.partitionBy(*keys).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offs = tot.select(*keys, "chunk",
                      F.coalesce(F.sum("_cn").over(before), F.lit(0)).alias("_off"),
                      F.sum("_cn").over(whole).alias("key_rows"),
                      *[F.coalesce(F.sum(f"_cs_{c}").over(before), F.lit(0)).alias(f"_offs_{c}") for c in sums])
    out = local.join(offs, [*keys, "chunk"])
    out = out.withColumn("pos", F.col("_off") + F.col("_lrn"))
    for c in sums:
        out = out.withColumn(f"cum_{c}", F.col(f"_offs_{c}") + F.col(f"_lcum_{c}"))
    drop = ["_hot", "_lrn", "_off", *[f"_lcum_{c}" for c in sums], *[f"_offs_{c}" for c in sums]]
    return out.drop(*drop)


def precede(df: DataFrame, keys: list[str], order: list[str], hot_keys: DataFrame | None, cols: list[str]) -> DataFrame:
    """Add ``previous``: a struct of ``cols`` of the row before within the key, null for the first.

    The first row of a chunk takes it from the last row of the chunk before.
    """
    base = assign_chunks(df, keys, order, hot_keys)
    w = Window.partitionBy(*keys, "chunk").orderBy(*order)
    local = base.withColumn("previous", F.lag(F.struct(*cols)).over(w))
    if hot_keys is None:
        return local.drop("chunk", "_hot")
    last = base.where("_hot").groupBy(*keys, "chunk").agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_last"))
    carried = last.select(*keys, "chunk", F.lag("_last").over(Window.partitionBy(*keys).orderBy("chunk")).alias("_carried"))
    return local.join(carried, [*keys, "chunk"], "left").withColumn("previous", F.coalesce("previous", "_carried")) \
        .drop("chunk", "_hot", "_carried")


def follow(df: DataFrame, keys: list[str], order: list[str], hot_keys: DataFrame | None, k: int, cols: list[str],
           where: Column | None = None) -> DataFrame:
    """For rows matching ``where``, add the next ``k`` rows' ``cols`` within the key.

    Adds ``next_<i>_<c>`` for i in 1..k and ``has_next_<i>`` (whether an i-th row
    follows). Leads inside a chunk come from the chunk's window; a row near the end of
    its chunk takes the rest from the first k rows of the following chunks. Without hot
    keys this is one window per key.
    """
    w = Window.partitionBy(*keys, "chunk").orderBy(*order)
    ahead = F.coalesce(*[F.lead(F.lit(i), i).over(w) for i in range(k, 0, -1)], F.lit(0))  # rows that follow in the chunk, up to k
    local = assign_chunks(df, keys, order, hot_keys).select(
        "*", ahead.alias("_ahead"), *[F.lead(c, i).over(w).alias(f"_l{i}_{c}") for i in range(1, k + 1) for c in cols])
    rows = local.where(where) if where is not None else local
    if hot_keys is not None:
        rows = rows.join(_after_chunks(df, keys, order, hot_keys, k, cols), [*keys, "chunk"], "left")
    added = []
    for i in range(1, k + 1):
        inside = F.col("_ahead") >= i
        # With i - j rows left in the chunk, the i-th row ahead is the j-th one after the chunk.
        beyond = [(F.col("_ahead") == i - j, j) for j in range(1, i + 1)] if hot_keys is not None else []
        has = F.when(inside, F.lit(True))
        for left, j in beyond:
            has = has.when(left, F.coalesce(F.col(f"_ce{j}"), F.lit(False)))
        added.append(has.otherwise(F.lit(False)).alias(f"has_next_{i}"))
        for c in cols:
            value = F.when(inside, F.col(f"_l{i}_{c}"))
            for left, j in beyond:
                value = value.when(left, F.col(f"_c{j}_{c}"))
            added.append(value.alias(f"next_{i}_{c}"))
    return rows.select(*df.columns, "chunk", *added)


def _after_chunks(df: DataFrame, keys: list[str], order: list[str], hot_keys: DataFrame, k: int, cols: list[str]) -> DataFrame:
    """For every chunk of a hot key, whether an i-th row follows it (``_ce<i>``) and that row's ``cols`` (``_c<i>_<c>``).

    Only the first k rows of each chunk are needed: seen from a chunk's last such row, the next
    k of them are the k rows that follow the chunk. They are picked by rank alone, from the rows
    of hot keys alone, so that Spark drops the others before it shuffles.
    """
    hot_rows = df.join(F.broadcast(hot_keys.select(*keys)), keys, "left_semi")
    rank = F.row_number().over(Window.partitionBy(*keys, "chunk").orderBy(*order))
    heads = assign_chunks(hot_rows, keys, order, hot_keys).withColumn("_rank", rank).where(F.col("_rank") <= k)
    w = Window.partitionBy(*keys).orderBy("chunk", "_rank")
    return heads.select(
        *keys, "chunk", F.lead("chunk").over(w).alias("_next_chunk"),
        *[F.lead(F.lit(True), i).over(w).alias(f"_ce{i}") for i in range(1, k + 1)],
        *[F.lead(c, i).over(w).alias(f"_c{i}_{c}") for i in range(1, k + 1) for c in cols],
    ).where(F.col("_next_chunk").isNull() | (F.col("_next_chunk") != F.col("chunk"))).drop("_next_chunk")


def prior_running_max(df: DataFrame, keys: list[str], order: str, value: str, chunk: int) -> DataFrame:
    """Add ``prior_max``: the largest ``value`` among rows of the key with a lower ``order``.

    ``order`` is numeric (an offset); rows are cut into ranges of ``chunk`` order values,
    each range windowed on its own, and the maxima of earlier ranges come from a small
    per-range table. That table is taken from each range's last row, so that it shares the
    ranges' shuffle and needs no scan of its own. Rows with a null key, order or value are left out.
    """
    d = df.withColumn("_chunk", F.floor(F.col(order) / chunk).cast("bigint"))
    for c in [*keys, "_chunk", value]:  # what the join would ask of one side only, which would keep the shuffles apart
        d = d.where(F.col(c).isNotNull())
    w = Window.partitionBy(*keys, "_chunk").orderBy(order)
    local = d.withColumn("_lmax", F.max(value).over(w.rowsBetween(Window.unboundedPreceding, -1)))
    cmax = local.withColumn("_last", F.lead(F.lit(False), 1, True).over(w)).where("_last") \
        .select(*keys, "_chunk", F.greatest("_lmax", value).alias("_cmax"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prev = cmax.select(*keys, "_chunk", F.max("_cmax").over(before).alias("_pmax"))
    return (local.join(prev, [*keys, "_chunk"])
            .withColumn("prior_max", F.greatest("_lmax", "_pmax"))
            .drop("_chunk", "_lmax", "_pmax"))
