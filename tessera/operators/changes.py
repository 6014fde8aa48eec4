"""Database change events read from a topic, turned into documents and table state.

Each record's value is a change event: a JSON object with ``before``, ``after``,
``source``, ``op`` and ``ts_ms``. A record is *valid* when its value (UTF-8, invalid
sequences replaced) is a JSON object holding before, after and ts_ms, any of which may
be JSON null. Valid records become search documents keyed by the event time ``ts_ms``;
invalid ones are set aside with a reason.

All operators take records in the source's fixed schema. Redelivered records repeat the
whole row; operators that need each record once call ``distinct_records`` first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.json import IMAGE_TYPE, image_members, member_as, member_json, parse_change_events
from tessera.operators import sequences
from tessera.operators.visits import distinct_visits
from tessera.sinks.tables import stored

RECORD_KEY = ["topic", "partition", "offset"]


def distinct_records(records: DataFrame, cols: tuple[str, ...] | None = None) -> DataFrame:
    """Each (topic, partition, offset) once, with ``cols`` only (all columns if None).

    Redelivered copies are identical rows, so a hash ``distinct`` over the position and
    the needed columns is exact; projecting first keeps the shuffle narrow.
    """
    return (records.select(*RECORD_KEY, *[c for c in cols if c not in RECORD_KEY]) if cols else records).distinct()


def parsed(records: DataFrame) -> DataFrame:
    """Records with ``text``, ``members`` and ``reason`` (see ``parse_change_events``)."""
    return parse_change_events(records)


def documents(records: DataFrame) -> DataFrame:
    """Valid events as documents: ``topic, partition, offset, doc_id, before, after``.

    ``doc_id`` is the ts_ms text; before/after are JSON texts; a JSON null in any of the
    three is the four-letter string 'null'.
    """
    p = parsed(records.select(*RECORD_KEY, "value")).where(F.col("reason").isNull())
    m = F.col("members")
    return p.select(*RECORD_KEY,
                    member_json(m, "ts_ms").alias("doc_id"),
                    member_json(m, "before").alias("before"),
                    member_json(m, "after").alias("after"))


def index_requests(records: DataFrame, index: str = "campusdb", type_: str = "data") -> DataFrame:
    """Valid events as requests to a search index: ``partition, offset, index, type, id, before, after``."""
    return documents(records).select("partition", "offset", F.lit(index).alias("index"), F.lit(type_).alias("type"),
                                     F.col("doc_id").alias("id"), "before", "after")


def rejects(records: DataFrame) -> DataFrame:
    """Invalid records: ``topic, partition, offset, raw, reason``."""
    p = parsed(records.select(*RECORD_KEY, "value")).where(F.col("reason").isNotNull())
    return p.select(*RECORD_KEY, F.col("text").alias("raw"), "reason")


def latest_documents(docs: DataFrame) -> DataFrame:
    """The index: one document per ``doc_id``, the highest (offset, partition) winning.

    ``max_by`` aggregates partially on the map side, so many events sharing one id
    (a bulk statement) never gather in one task as raw rows.
    """
    win = F.max_by(F.struct("before", "after", "partition", "offset"), F.struct("offset", "partition"))
    return (docs.groupBy("doc_id").agg(win.alias("w"))
            .select("doc_id", "w.before", "w.after", "w.partition", "w.offset"))


def lossless_documents(records: DataFrame) -> DataFrame:
    """Documents keyed by record position ``topic:partition:offset``: ``doc_id, ts, before, after``."""
    d = documents(records)
    return (d.select(F.concat_ws(":", "topic", F.col("partition").cast("string"),
                                 F.col("offset").cast("string")).alias("doc_id"),
                     F.col("doc_id").alias("ts"), "before", "after")
            .distinct())


def id_collisions(records: DataFrame) -> DataFrame:
    """Event-time ids held by several distinct valid records, and which one the index keeps."""
    d = documents(distinct_records(records, ("value",)))
    keep = F.max_by(F.struct("partition", "offset"), F.struct("offset", "partition"))
    return (d.groupBy("doc_id").agg(F.count(F.lit(1)).alias("events"), keep.alias("k"))
            .where(F.col("events") >= 2)
            .select("doc_id", "events", (F.col("events") - 1).alias("lost"),
                    F.col("k.partition").alias("kept_partition"), F.col("k.offset").alias("kept_offset")))


def unwrap(records: DataFrame) -> DataFrame:
    """Valid events as typed columns: op, ts_ms, before/after images, source position."""
    p = parsed(records.select(*RECORD_KEY, "value")).where(F.col("reason").isNull())
    m = F.col("members")
    src = m["source"]
    return p.select("partition", "offset",
                    member_as(m, "op", "string").alias("op"),
                    member_as(m, "ts_ms", "bigint").alias("ts_ms"),
                    member_as(m, "before", IMAGE_TYPE).alias("before"),
                    member_as(m, "after", IMAGE_TYPE).alias("after"),
                    F.try_variant_get(src, "$.db", "string").alias("db"),
                    F.try_variant_get(src, "$.table", "string").alias("table_name"),
                    F.try_variant_get(src, "$.snapshot", "boolean").alias("snapshot"))


def op_counts(records: DataFrame, unit_seconds: int = 3600, name: str = "hour") -> DataFrame:
    """Change events per UTC time bucket and kind: the op, 'none', 'tombstone' or 'rejected'."""
    p = parsed(distinct_records(records, ("value", "timestamp")))
    kind = (F.when(F.col("value").isNull(), F.lit("tombstone"))
            .when(F.col("reason").isNotNull(), F.lit("rejected"))
            .otherwise(F.coalesce(member_as(F.col("members"), "op", "string"), F.lit("none"))))
    step = unit_seconds * 1_000_000
    bucket = F.timestamp_micros(F.floor(F.unix_micros("timestamp") / step) * step)
    return (p.select(bucket.alias(name), kind.alias("kind"))
            .groupBy(name, "kind").agg(F.count(F.lit(1)).alias("records")))


def events(records: DataFrame) -> DataFrame:
    """Distinct valid events with ``partition, offset, op, ts_ms, before, after`` (images typed)."""
    return unwrap(distinct_records(records, ("value",))).select("partition", "offset", "op", "ts_ms", "before", "after")


def row_events(records: DataFrame) -> DataFrame:
    """Events that change a source row, with its ``ref``: those of the operations c, r, u and d."""
    ref = F.when(F.col("op") == "d", F.col("before.ref")).otherwise(F.col("after.ref"))
    return unwrap(records).where(F.col("op").isin("c", "r", "u", "d")).withColumn("ref", ref).where(F.col("ref").isNotNull())


def replay_snapshot(records: DataFrame) -> DataFrame:
    """Current copy of the source table: the latest event per ref, deletes removed."""
    last = F.max_by(F.struct("op", "ts_ms", "after"), F.struct("offset", "partition"))
    state = row_events(records).groupBy("ref").agg(last.alias("l"))
    return (state.where(F.col("l.op") != "d")
            .select("ref", F.col("l.after.username").alias("username"),
                    F.col("l.after.password").alias("password"), F.col("l.after.comment").alias("comment"),
                    F.col("l.after.class_id").alias("class_id"), F.col("l.after.updated_at").alias("updated_at"),
                    F.col("l.op").alias("last_op"), F.col("l.ts_ms").alias("last_ts_ms")))


def change_history(records: DataFrame) -> DataFrame:
    """Per ref, its valid events in record order: ``ref, events, history``."""
    ev = events(records)
    ev = ev.withColumn("ref", F.coalesce(F.col("after.ref"),
                                         F.when(F.col("after").isNull(), F.col("before.ref"))))
    hist = F.array_sort(F.collect_list(F.struct("offset", "partition", "op", "ts_ms")))
    return (ev.where(F.col("ref").isNotNull()).groupBy("ref")
            .agg(F.count(F.lit(1)).alias("events"), hist.alias("h"))
            .select("ref", "events",
                    F.transform("h", lambda x: F.struct(x["offset"].alias("offset"), x["op"].alias("op"),
                                                        x["ts_ms"].alias("ts_ms"))).alias("history")))


def feed_lag(records: DataFrame, unit_seconds: int = 3600) -> DataFrame:
    """Delivery delay of the change feed per UTC hour of producer time.

    For distinct valid events with a numeric ts_ms: ``events``, mean and maximum of
    (producer time - event time) in milliseconds, and ``clock_skewed`` = events whose
    producer time precedes their event time.
    """
    p = parsed(distinct_records(records, ("value", "timestamp"))).where(F.col("reason").isNull())
    ts_ms = member_as(F.col("members"), "ts_ms", "bigint")
    lag = F.floor(F.unix_micros("timestamp") / 1000).cast("bigint") - ts_ms
    step = unit_seconds * 1_000_000
    hour = F.timestamp_micros(F.floor(F.unix_micros("timestamp") / step) * step)
    return (p.select(hour.alias("hour"), lag.alias("lag")).where(F.col("lag").isNotNull())
            .groupBy("hour").agg(F.count(F.lit(1)).alias("events"), F.avg("lag").alias("avg_lag_ms"),
                                 F.max("lag").alias("max_lag_ms"),
                                 F.count(F.when(F.col("lag") < 0, 1)).alias("clock_skewed")))


def row_states(records: DataFrame) -> DataFrame:
    """The state of each source row after every millisecond in which it changed: ``ref, ts_ms, op, after``.

    Of a row's events that share a ts_ms, the one with the highest (offset, partition) counts.
    """
    last = F.max_by(F.struct("op", "after"), F.struct("offset", "partition"))
    return row_events(records).where(F.col("ts_ms").isNotNull()).groupBy("ref", "ts_ms").agg(last.alias("s")) \
        .select("ref", "ts_ms", "s.op", "s.after")


def validity_periods(records: DataFrame, **hot) -> DataFrame:
    """The source table's history: every state of a row with the time from and to which it held.

    ``valid_to`` is the time of the row's next event and null for its present state; the
    time after a delete is covered by no period. Periods of a row never overlap.
    """
    states = stored(row_states(records), "row-states")
    hot_keys = sequences.measure_hot_keys(states.select("ref", "ts_ms"), ["ref"], ["ts_ms"], **hot)
    following = sequences.follow(states, ["ref"], ["ts_ms"], hot_keys, 1, ["ts_ms"], where=F.col("op") != "d")
    return following.select("ref", F.timestamp_millis("ts_ms").alias("valid_from"), F.timestamp_millis("next_1_ts_ms").alias("valid_to"),
                            *[F.col(f"after.{c}").alias(c) for c in ("username", "password", "comment", "class_id", "updated_at")])


def chain_breaks(records: DataFrame, **hot) -> DataFrame:
    """Events whose before image is not the state in which their source row was last left.

    Such a break shows that changes are missing from the feed. ``fields`` names the members that
    differ as JSON values or stand in only one of the two images; a row's first event
    is compared with an empty image.
    """
    valid = parsed(distinct_records(records, ("value",))).where(F.col("reason").isNull())
    m = F.col("members")
    ref = F.coalesce(F.try_variant_get(m["after"], "$.ref", "bigint"),
                     F.when(member_json(m, "after") == "null", F.try_variant_get(m["before"], "$.ref", "bigint")))
    images = stored(valid.select(ref.alias("ref"), "partition", "offset", image_members(m, "before").alias("before"),
                                 image_members(m, "after").alias("after")).where("ref is not null"), "images")
    order = ["offset", "partition"]
    hot_keys = sequences.measure_hot_keys(images.select("ref", *order), ["ref"], order, **hot)
    linked = sequences.precede(images, ["ref"], order, hot_keys, ["offset", "after"])
    known = F.coalesce("previous.after", F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<string>")))
    names = F.array_distinct(F.concat(F.map_keys("before"), F.map_keys(known)))
    differ = F.filter(names, lambda k: ~F.try_element_at(F.col("before"), k).eqNullSafe(F.try_element_at(known, k)))
    return linked.where("before is not null").select("ref", "partition", "offset", F.col("previous.offset").alias("previous_offset"),
                                                     F.sort_array(differ).alias("fields")).where(F.size("fields") > 0)


def deleted_refs(records: DataFrame) -> DataFrame:
    """Source rows whose latest event is a delete: ``ref``."""
    last = row_events(records).groupBy("ref").agg(F.max_by("op", F.struct("offset", "partition")).alias("op"))
    return last.where("op = 'd'").select("ref")


def without_refs(documents: DataFrame, refs: DataFrame) -> DataFrame:
    """``documents`` without those whose before or after image is of one of the ``refs``."""
    for image in ("before", "after"):
        ref = F.try_variant_get(F.try_parse_json(image), "$.ref", "bigint")
        documents = documents.withColumn("_ref", ref).join(refs.withColumnRenamed("ref", "_ref"), "_ref", "left_anti").drop("_ref")
    return documents


def class_activity(visits: DataFrame, records: DataFrame, **hot) -> DataFrame:
    """Visits, users and time spent per UTC day and school class: ``day, class_id, visits, users, total_cost``.

    A visit counts for the class its user belonged to at that moment, after all changes up to
    and including its time; ``class_id`` is null for users unknown, deleted or in no class then.
    Visits and changes form one sequence per user. Each visit knows how many changes came
    before it, and visits between two changes are summed up before they meet their class.
    """
    v = distinct_visits(visits, ["visit_id", "user_id", "cost", "visit_time"])
    states = stored(row_states(records).select("ref", "ts_ms", "after.class_id"), "row-classes")
    moves = states.select(F.col("ref").alias("user_id"), (F.col("ts_ms") * 1000).alias("us"), F.lit(0).alias("kind"),
                          F.col("ts_ms").alias("id"), "class_id", F.lit(None).cast("int").alias("cost"), F.lit(1).alias("moves"))
    both = v.select("user_id", F.unix_micros("visit_time").alias("us"), F.lit(1).alias("kind"), F.col("visit_id").alias("id"),
                    F.lit(None).cast("int").alias("class_id"), "cost", F.lit(0).alias("moves")).unionByName(moves)
    order = ["us", "kind", "id"]
    hot_keys = sequences.measure_hot_keys(both.select("user_id", *order), ["user_id"], order, **hot)
    numbered = sequences.number_rows(both, ["user_id"], order, hot_keys, sums=("moves",))
    day = F.date_from_unix_date(F.floor(F.col("us") / 86_400_000_000).cast("int"))
    spent = numbered.where("kind = 1").groupBy("user_id", "cum_moves", day.alias("day")) \
        .agg(F.count(F.lit(1)).alias("visits"), F.sum("cost").alias("cost"))
    return spent.join(numbered.where("kind = 0").select("user_id", "cum_moves", "class_id"), ["user_id", "cum_moves"], "left") \
        .groupBy("day", "class_id").agg(F.sum("visits").alias("visits"), F.count_distinct("user_id").alias("users"),
                                        F.sum("cost").cast("bigint").alias("total_cost"))
