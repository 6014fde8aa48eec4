"""JSON column expressions for topic records and database change events.

A topic record has the message source's fixed schema (key, value, topic, partition,
offset, timestamp, timestampType). Its *envelope* is the JSON object the downstream jobs
consume: partition, offset, topic, and value and key as UTF-8 text (JSON null when the
bytes are null).

A change event is a JSON object with the members before, after, source, op and ts_ms.
It is parsed once, as a map from member name to a VARIANT, which gives in a single pass:
whether the text is an object, which members are present (JSON null included), and
each member's exact JSON text.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import utf8_text

# Members a change event needs to become a search document.
REQUIRED_MEMBERS = ("before", "after", "ts_ms")

# Typed row image of the source table, for the unwrapped view.
IMAGE_TYPE = ("struct<ref:bigint,username:string,password:string,comment:string,"
              "class_id:int,updated_at:bigint>")

# Reasons a change record is set aside, in the order they are checked.
NULL_VALUE = "null_value"
MALFORMED_JSON = "malformed_json"
NOT_OBJECT = "not_object"
MISSING_FIELD = "missing_field"

# Marks the end of a text that is parsed inside an array; new for each process, so that no text can hold it.
END_MARK = uuid.uuid4().hex


def envelope(partition: Column | str = "partition", offset: Column | str = "offset",
             topic: Column | str = "topic", value: Column | str = "value",
             key: Column | str = "key") -> Column:
    """JSON envelope text of a record; null value or key become JSON null members."""
    def col(c):
        return F.col(c) if isinstance(c, str) else c
    return F.to_json(
        F.struct(col(partition).alias("partition"), col(offset).alias("offset"),
                 col(topic).alias("topic"), utf8_text(col(value)).alias("value"),
                 utf8_text(col(key)).alias("key")),
        {"ignoreNullFields": "false"})


def _closed_array(text: Column) -> Column:
    """``[text, end mark]``: one JSON value in ``text`` makes this an array of exactly two."""
    return F.concat(F.lit("["), text, F.lit(f',{{"{END_MARK}":0}}]'))


def object_members(text: Column) -> Column:
    """Top-level members of a JSON object text as map<string, variant>.

    NULL unless the whole text is one JSON object, blanks around it allowed. The text is
    parsed as the first element of an array that ends with a mark, so a second value, a
    stray bracket or nothing at all changes the array or breaks it.
    """
    parsed = F.from_json(_closed_array(text), "array<map<string,variant>>",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # The filter binds the parsed array once for its test and its use.
    whole = F.filter(F.array(parsed), lambda p: (F.size(p) == 2) & F.map_contains_key(F.get(p, 1), END_MARK))
    return F.get(F.get(whole, 0), 0)


def reject_reason(raw_bytes: Column, text: Column, members: Column) -> Column:
    """Why a change record cannot become a document, or NULL when it can."""
    has_all = F.lit(True)
    for name in REQUIRED_MEMBERS:
        has_all = has_all & F.map_contains_key(members, name)
    starts_object = F.regexp_like(text, F.lit("\\A[ \\t\\n\\r]*\\{"))
    one_value = F.try_variant_get(F.try_parse_json(_closed_array(text)), f'$[1]["{END_MARK}"]', "int").isNotNull()
    return (F.when(raw_bytes.isNull(), F.lit(NULL_VALUE))
            .when(members.isNull(), F.when(starts_object | ~one_value, F.lit(MALFORMED_JSON)).otherwise(F.lit(NOT_OBJECT)))
            .when(~has_all, F.lit(MISSING_FIELD)))


def member_json(members: Column, name: str) -> Column:
    """Exact JSON text of a member; 'null' for JSON null; NULL when absent."""
    return F.to_json(members[name])


def member_as(members: Column, name: str, type_: str) -> Column:
    """A member cast to a SQL type; NULL when absent, JSON null or not convertible."""
    return F.try_variant_get(members[name], "$", type_)


def image_members(members: Column, name: str) -> Column:
    """The members of an object member as map<string, string> of JSON texts; NULL if it is no object.

    Equal JSON values have equal texts here, whatever the order of their members.
    """
    return F.transform_values(F.try_variant_get(members[name], "$", "map<string,variant>"),
                              lambda k, v: F.coalesce(F.to_json(v), F.lit("null")))


def parse_change_events(records, value: str = "value"):
    """Add the parsed columns of a change event to each record.

    Adds ``text`` (UTF-8 value), ``members`` (map<string,variant>) and ``reason``
    (NULL for a valid event, else one of the reject reasons).
    """
    text = utf8_text(F.col(value))
    return (records
            .withColumn("text", text)
            .withColumn("members", object_members(F.col("text")))
            .withColumn("reason", reject_reason(F.col(value), F.col("text"), F.col("members"))))
