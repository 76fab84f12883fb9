"""Decoding message values into wire events.

A message value is UTF-8 JSON in one of three forms:

* **enveloped** - an object whose ``payload`` is the event JSON as a string
  (``{"schema": {...}, "payload": "{\\"unix_time\\": ...}"}``);
* **quoted**    - the event JSON written as a JSON string;
* **bare**      - the event object itself.

A JSON string, or an object's string payload, is parsed once more.  The
result must be an object with integer ``unix_time`` and ``category_id`` and
string ``ip`` and ``type``, all non-null, for the record to yield an event.
A number with a fraction or an exponent is not an integer, and a field of the
wrong JSON type counts as missing.  Extra fields are ignored.

Parsing uses Spark's ``VARIANT`` type, runs in the JVM and never fails the query
on bad input.  A text must be one whole JSON value: see :func:`with_json`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON integer types as reported by schema_of_variant.
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def decode_value(value: str | Column = "value") -> Column:
    """Message bytes to UTF-8 text; each invalid byte sequence becomes U+FFFD."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


def is_valid_utf8(value: str | Column = "value") -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return F.is_valid_utf8(v.cast("string"))


def with_json(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Adds ``name``: ``text`` parsed as one JSON value, or null.

    The parser stops after the first value and would ignore what follows.  So
    the text is parsed as the first element of an array whose second element
    is the text's hash; anything after the value breaks or moves the hash.
    """
    mark = F.xxhash64(text)
    array = F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]"))
    return (
        df.withColumn("_array", F.try_parse_json(array))
        .withColumn(name, F.when(F.try_variant_get("_array", "$[1]", "bigint") == mark, F.variant_get("_array", "$[0]", "variant")))
        .drop("_array")
    )


def json_kind(text: Column) -> Column:
    """First non-blank character of a JSON text: ``{`` object, ``"`` string."""
    return F.substr(F.ltrim(text, F.lit(" \t\r\n")), F.lit(1), F.lit(1))


def _variant_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def integer_field(obj: Column, name: str) -> Column:
    """An integer field of a parsed object as bigint, else null."""
    path = f"$.{name}"
    return F.when(_variant_type(obj, path).isin(*_INTEGER_TYPES), F.variant_get(obj, path, "bigint"))


def string_field(obj: Column, name: str) -> Column:
    """A string field of a parsed object, else null."""
    path = f"$.{name}"
    return F.when(_variant_type(obj, path) == "STRING", F.variant_get(obj, path, "string"))


def event_fields(obj: Column, is_object: Column) -> list[Column]:
    """The four wire fields of a parsed object; nulls when it is not an object."""
    return [
        F.when(is_object, integer_field(obj, "unix_time")).alias("unix_time"),
        F.when(is_object, integer_field(obj, "category_id")).alias("category_id"),
        F.when(is_object, string_field(obj, "ip")).alias("ip"),
        F.when(is_object, string_field(obj, "type")).alias("type"),
    ]


def _complete(e: Column) -> Column:
    return e["unix_time"].isNotNull() & e["category_id"].isNotNull() & e["ip"].isNotNull() & e["type"].isNotNull()


def yielded_events(df: DataFrame, fields: list[Column], keep: tuple[str, ...] = ()) -> DataFrame:
    """The rows whose decoded fields form a whole event: ``keep`` plus the four fields.

    A record yields zero or one event, expressed as the inline expansion of an
    array of one element, or of none at all.  The fields are columns of a projection below
    it, so the decoding is evaluated once per record and copied neither into a
    separate filter nor into both the test and the event.
    """
    decoded = df.select(*keep, F.struct(*fields).alias("_event"))
    event = F.col("_event")
    return decoded.select(*keep, F.inline(F.when(_complete(event), F.array(event))))


def rejected_records(df: DataFrame, fields: list[Column], extra: list[Column], keep: tuple[str, ...] = ()) -> DataFrame:
    """The rows whose decoded fields do not form a whole event, with ``extra`` columns."""
    row = F.struct(F.struct(*fields).alias("e"), *extra)
    kept = F.array_compact(F.array(F.when(~_complete(row["e"]), row)))
    return df.select(*keep, F.inline(kept)).drop("e")


def with_decoded(df: DataFrame, value: str = "value") -> DataFrame:
    """Adds the decoding steps of ``value`` as columns.

    ``text`` (UTF-8 text), ``utf8_ok``, ``outer`` (parsed text), ``outer_kind``,
    ``payload`` (string payload of an object, else null), ``inner_text`` (the
    text parsed a second time: a payload or a JSON string's content),
    ``event`` (the object that should hold the event) and ``event_is_object``.
    """
    kind = json_kind(F.col("text"))
    texts = df.withColumn("text", decode_value(value)).withColumn("utf8_ok", is_valid_utf8(value))
    opened = (
        with_json(texts, "outer", F.col("text"))
        .withColumn("outer_kind", F.when(F.col("outer").isNotNull(), kind))
        .withColumn(
            "payload",
            F.when(F.col("outer_kind") == "{", string_field(F.col("outer"), "payload")),
        )
        .withColumn(
            "inner_text",
            F.coalesce(
                F.col("payload"),
                F.when(F.col("outer_kind") == '"', F.variant_get(F.col("outer"), "$", "string")),
            ),
        )
    )
    return (
        with_json(opened, "inner", F.col("inner_text"))
        .withColumn(
            "event",
            F.when(F.col("inner_text").isNotNull(), F.col("inner")).otherwise(F.col("outer")),
        )
        .withColumn(
            "event_is_object",
            F.coalesce(
                F.when(F.col("inner_text").isNotNull(), json_kind(F.col("inner_text")) == "{")
                .when(F.col("inner_text").isNull(), F.col("outer_kind") == "{"),
                F.lit(False),
            )
            & F.col("event").isNotNull(),
        )
    )


def decode_events(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Each record's wire fields (nulls where it yields no event) plus ``keep``."""
    d = with_decoded(df, value)
    return d.select(*keep, *event_fields(F.col("event"), F.col("event_is_object")))


def decode_valid_events(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Only the records that yield an event: ``keep`` plus the four wire fields."""
    d = with_decoded(df, value)
    return yielded_events(d, event_fields(F.col("event"), F.col("event_is_object")), keep)


def record_form(d: DataFrame) -> Column:
    """Form of a decoded record: invalid, enveloped, quoted or bare."""
    yields_event = F.col("unix_time").isNotNull() & F.col("category_id").isNotNull() \
        & F.col("ip").isNotNull() & F.col("type").isNotNull()
    return (
        F.when(~yields_event, F.lit("invalid"))
        .when(F.col("payload").isNotNull(), F.lit("enveloped"))
        .when(F.col("outer_kind") == '"', F.lit("quoted"))
        .otherwise(F.lit("bare"))
    )


def rejection_reason(value: str = "value") -> Column:
    """Why a decoded record yields no event (first that applies).

    ``null_value``, ``bad_utf8``, ``not_json`` (the text, or a string or
    payload it holds, is not JSON) or ``bad_event``.  Use on the output of
    :func:`with_decoded` after :func:`event_fields`.
    """
    return (
        F.when(F.col(value).isNull(), F.lit("null_value"))
        .when(~F.col("utf8_ok"), F.lit("bad_utf8"))
        .when(F.col("outer").isNull(), F.lit("not_json"))
        .when(F.col("inner_text").isNotNull() & F.col("inner").isNull(), F.lit("not_json"))
        .otherwise(F.lit("bad_event"))
    )


def unwrap_envelope(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """The string ``payload`` of enveloped records, else null."""
    d = with_decoded(df, value)
    return d.select(*keep, F.col("payload"))


def parse_payload(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Wire fields from the payload of enveloped records; four nulls otherwise."""
    d = with_decoded(df, value)
    enveloped = F.col("payload").isNotNull()
    is_object = enveloped & F.col("inner").isNotNull() & (json_kind(F.col("payload")) == "{")
    return d.select(*keep, *event_fields(F.col("inner"), is_object))


def parse_bare_events(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Wire fields from bare or JSON-quoted events; envelopes give four nulls."""
    d = with_decoded(df, value)
    quoted = F.col("outer_kind") == '"'
    obj = F.when(quoted, F.col("inner")).otherwise(F.col("outer"))
    obj_text_kind = F.when(quoted, json_kind(F.col("inner_text"))).otherwise(F.col("outer_kind"))
    is_object = obj.isNotNull() & (obj_text_kind == "{") & F.col("payload").isNull()
    return d.select(*keep, *event_fields(obj, is_object))


def with_parsed_object(df: DataFrame, text: Column) -> DataFrame:
    """Adds ``_text`` and its parse ``_obj`` (null unless the text is one JSON value)."""
    return with_json(df.withColumn("_text", text), "_obj", F.col("_text"))


def object_line_fields() -> list[Column]:
    """Wire fields of ``_obj`` from :func:`with_parsed_object`, when ``_text`` is an object."""
    is_object = F.col("_obj").isNotNull() & (json_kind(F.col("_text")) == "{")
    return event_fields(F.col("_obj"), is_object)
