"""Scan of raw posted bodies into bronze elements.

A posted body is a JSON array of events or one event object. Each body is
parsed once into a Variant; array elements become one row each with their
position, and a body that is not a JSON object or array is kept whole as a
single corrupt row so nothing is lost. Field access afterwards goes through
`variant_get`, which reads the binary Variant without re-parsing text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growlake.functions.columns import parse_event_time
from growlake.functions.lookups import ENVELOPE_KEYS, PAYLOAD_RENAMES

ELEMENT = "el"


def read_raw_text(spark: SparkSession, path: str) -> DataFrame:
    """Scan newline-delimited posted bodies from text files, keeping corrupt lines.

    Each line becomes one body; `raw_id` is derived from the file, the
    text and its count among equal lines, so a rerun over the same files yields the same ids.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("body"), F.input_file_name().alias("source_path"))
    copies = Window.partitionBy("source_path", "body").orderBy("body")
    return lines.withColumn("copy", F.row_number().over(copies)).select(
        F.xxhash64("source_path", "body", "copy").alias("raw_id"),
        F.current_timestamp().alias("received_at"),
        "source_path", "body",
    )


def is_object(el: str = ELEMENT) -> Column:
    """True when a variant holds a JSON object: only objects cast to a struct
    (here one with a field no event carries), and the cast reads no values."""
    return F.try_variant_get(F.col(el), "$", "struct<_o_:variant>").isNotNull()


def parse_bodies(raw: DataFrame) -> DataFrame:
    """One row per JSON-object element of each body, plus one per corrupt body.

    Input columns: raw_id, received_at, source_path, body. Output adds
    position (int, null for corrupt bodies), is_corrupt, el (variant, null
    for corrupt bodies) and corrupt_body (the whole body of a corrupt row).
    `raw_json()` renders the element text where a job outputs it.
    """
    parsed = raw.withColumn("_v", F.try_parse_json("body"))
    first = F.regexp_extract(F.col("body"), r"^\s*(\S)", 1)
    elements = (
        F.when(F.col("_v").isNull(), F.lit(None))
        .when(first == F.lit("["), F.col("_v").try_cast("array<variant>"))
        .when(first == F.lit("{"), F.array(F.col("_v")))
    )
    parsed = parsed.withColumn("_els", elements).withColumn("is_corrupt", F.col("_els").isNull())
    corrupt_item = F.array(F.struct(F.lit(None).cast("int").alias("position"),
                                    F.lit(None).cast("variant").alias(ELEMENT)))
    items = F.when(F.col("is_corrupt"), corrupt_item).otherwise(
        F.transform("_els", lambda e, i: F.struct(i.alias("position"), e.alias(ELEMENT))))
    exploded = parsed.select("raw_id", "received_at", "source_path", "is_corrupt",
                             F.when(F.col("is_corrupt"), F.col("body")).alias("corrupt_body"),
                             F.inline(items))
    return exploded.filter(F.col("is_corrupt") | is_object())


def raw_json() -> Column:
    """The element as JSON text, or the whole body of a corrupt row."""
    return F.when(F.col("is_corrupt"), F.col("corrupt_body")).otherwise(F.to_json(F.col(ELEMENT)))


def vtext(path: str, el: str = ELEMENT) -> Column:
    """A JSON value as text: strings unquoted, numbers and booleans as written,
    objects and arrays as JSON, JSON null as null."""
    return F.try_variant_get(F.col(el), path, "string")


def has_payload(el: str = ELEMENT) -> Column:
    """True when the element carries a nested-envelope `payload` object."""
    return F.try_variant_get(F.col(el), "$.payload", "map<string,variant>").isNotNull()


def key_path(key: str) -> str:
    return "$." + key if key.isidentifier() else "$['" + key + "']"


_PAYLOAD_SOURCES: dict[str, tuple[str, ...]] = {}
for _src, _dst in PAYLOAD_RENAMES.items():
    _PAYLOAD_SOURCES.setdefault(_dst, ())
    _PAYLOAD_SOURCES[_dst] = _PAYLOAD_SOURCES[_dst] + (_src,)


NESTED = "_nested"
PAYLOAD = "_payload"


def with_payload(df: DataFrame, el: str = ELEMENT) -> DataFrame:
    """Add the nested `payload` (a variant) and a flag telling nested elements apart.

    Computed once per element so later field lookups only read the variant.
    """
    return (df.withColumn(PAYLOAD, F.try_variant_get(F.col(el), "$.payload", "variant"))
              .withColumn(NESTED, F.coalesce(has_payload(el), F.lit(False))))


def field_text(name: str, el: str = ELEMENT) -> Column:
    """Text of a flat field, reading nested envelopes the documented way.

    Flat elements hold every field at the top level. Nested elements hold
    envelope ids at the top level, the event time in `event_timestamp`,
    and the rest inside `payload`, some under documented older names.
    Expects the columns added by `with_payload`.
    """
    flat = vtext(key_path(name), el)
    if name == "timestamp":
        nested = F.coalesce(vtext("$.event_timestamp", el), vtext("$.timestamp", el))
    elif name in ENVELOPE_KEYS:
        nested = F.coalesce(vtext(key_path(name), el), vtext(key_path(name), PAYLOAD))
    else:
        sources = _PAYLOAD_SOURCES.get(name, ()) + (name,)
        nested = F.coalesce(*[vtext(key_path(s), PAYLOAD) for s in sources])
    return F.when(F.col(NESTED), nested).otherwise(flat)


def event_time(el: str = ELEMENT) -> Column:
    """The element's `timestamp`, else its `event_timestamp`, as a UTC instant."""
    return F.coalesce(parse_event_time(vtext("$.timestamp", el)),
                      parse_event_time(vtext("$.event_timestamp", el)))


def bronze_rows(elements: DataFrame) -> DataFrame:
    """Bronze table rows from parsed elements."""
    et = event_time()
    return elements.select(
        F.col("raw_id").cast("long").alias("raw_id"),
        F.col("position").cast("int").alias("position"),
        vtext("$.event_id").alias("event_id"),
        vtext("$.event_type").alias("event_type"),
        vtext("$.facility_id").alias("facility_id"),
        et.alias("event_time"),
        F.to_date(et).alias("event_date"),
        F.col("is_corrupt"),
        raw_json().alias("raw_json"),
        F.col("received_at").alias("bronze_ingested_at"),
    )
