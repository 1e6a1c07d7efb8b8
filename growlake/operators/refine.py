"""Bronze to silver refinement: routing, typing, validation and quarantine.

Each event family is described by a list of `Field` specs. One spec gives
both the cleaned, typed silver column and the named rules it can fail, so
the silver table and the quarantine log can never disagree. Rule names are
`<field>_missing` (null or blank), `<field>_range` (outside bounds or an
unreadable number), `<field>_enum` (not an allowed value) and
`<field>_orphan` (no registry row).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growlake.functions import columns as C
from growlake.functions.lookups import (
    CANONICAL_UNITS, FAMILY_SPELLINGS, MAINTENANCE_STATUSES, MAINTENANCE_TYPE_REPAIRS,
    OPERATING_STATUSES, LIFECYCLE_STAGES, PLAUSIBLE_RANGES, SENSOR_STATUSES, STATUS_REPAIRS,
    UNIT_CONVERSIONS, WIDE_SENSOR_KEYS,
)
from growlake.sources.raw import ELEMENT, NESTED, PAYLOAD, field_text, vtext, with_payload


def family_of(event_type: Column) -> Column:
    """Canonical family of an event_type spelling (trimmed, case kept), else quarantine."""
    pairs = []
    for fam, spellings in FAMILY_SPELLINGS.items():
        for sp in spellings:
            pairs += [F.lit(sp), F.lit(fam)]
    lookup = F.try_element_at(F.create_map(*pairs), F.trim(event_type))
    return F.when(event_type.isNull(), F.lit("quarantine")).otherwise(
        F.coalesce(lookup, F.lit("quarantine")))


def route(elements: DataFrame) -> DataFrame:
    """Parsed (non-corrupt) elements with `event_id`, `event_type` as given and `family`."""
    et = vtext("$.event_type")
    return (elements.filter(~F.col("is_corrupt"))
            .withColumn("event_id_text", vtext("$.event_id"))
            .withColumn("event_type", et)
            .withColumn("family", family_of(et)))


@dataclass(frozen=True)
class Field:
    """One silver column: how to clean it and which rules it carries.

    kind: text, upper, lower, number, long, bool, timestamp, hash.
    """

    name: str
    kind: str = "text"
    required: bool = False
    lo: float | None = None
    hi: float | None = None
    lo_open: bool = False
    hi_open: bool = False
    values: tuple[str, ...] = ()
    repairs: dict[str, str] = field(default_factory=dict)
    whole: bool = False
    source: str | None = None

    def text(self) -> Column:
        return field_text(self.source or self.name)

    def value(self, text: Column) -> Column:
        k = self.kind
        if k == "text":
            return C.clean_text(text)
        if k == "upper":
            return C.repair(C.clean_upper(text), self.repairs) if self.repairs else C.clean_upper(text)
        if k == "lower":
            return C.clean_lower(text)
        if k == "number":
            return C.to_double(C.clean_text(text))
        if k == "long":
            return C.to_double(C.clean_text(text))
        if k == "bool":
            return C.to_bool(text)
        if k == "timestamp":
            return C.parse_event_time(text)
        if k == "hash":
            return C.sha256_hex(C.clean_text(text))
        raise ValueError(f"unknown field kind {k}")

    def rules(self, text: Column, value: Column) -> list[tuple[str, Column]]:
        out: list[tuple[str, Column]] = []
        n = self.name
        if self.kind in ("number", "long"):
            present = C.clean_text(text).isNotNull()
            if self.required:
                out.append((f"{n}_missing", ~present))
            if not self.required and self.lo is None and self.hi is None and not self.whole:
                return out  # no rule: unreadable text is null
            bad = value.isNull()
            if self.lo is not None:
                bad = bad | ((value <= F.lit(self.lo)) if self.lo_open else (value < F.lit(self.lo)))
            if self.hi is not None:
                bad = bad | ((value >= F.lit(self.hi)) if self.hi_open else (value > F.lit(self.hi)))
            if self.whole:
                bad = bad | (value != F.floor(value))
            out.append((f"{n}_range", present & bad))
            return out
        if self.required:
            out.append((f"{n}_missing", value.isNull()))
        if self.values:
            out.append((f"{n}_enum", value.isNotNull() & ~value.isin(*self.values)))
        return out


@dataclass(frozen=True)
class Family:
    """A silver table: the families it reads and its ordered fields."""

    name: str
    families: tuple[str, ...]
    fields: tuple[Field, ...]
    element_filter: Callable[[], Column] | None = None


EVENT_ID = Field("event_id", "text", required=True)
TIMESTAMP = Field("timestamp", "timestamp", required=True)

EQUIPMENT = Family("equipment", ("equipment",), (
    EVENT_ID,
    Field("facility_id", "upper", required=True),
    Field("zone_id", "upper", required=True),
    Field("equipment_id", "text", required=True),
    Field("equipment_type", "text"),
    Field("operating_status", "upper", required=True, values=OPERATING_STATUSES, repairs=STATUS_REPAIRS),
    Field("health", "number", required=True, lo=0, hi=100),
    Field("current_load", "number", required=True, lo=0, hi=100),
    Field("failure_probability", "number", required=True, lo=0, hi=1),
    Field("runtime_hours", "number", required=True, lo=0),
    Field("vibration_vps", "number", required=True, lo=0, hi=20, lo_open=True),
    Field("operating_temperature_c", "number", required=True, lo=0, hi=100, lo_open=True),
    Field("power_consumption_kw", "number", required=True, lo=0, hi=100, lo_open=True),
    Field("operator_contact", "hash"),
    Field("operator_phone", "hash"),
    TIMESTAMP,
))

ENVIRONMENTAL = Family("environmental", ("environmental",), (
    EVENT_ID,
    Field("facility_id", "upper", required=True),
    Field("sensor_type", "lower", required=True, values=tuple(PLAUSIBLE_RANGES)),
    Field("sensor_value", "number"),
    Field("unit", "text"),
    Field("sensor_status", "upper", required=True, values=SENSOR_STATUSES),
    Field("weather", "upper", required=True),
    Field("is_daytime", "bool"),
    TIMESTAMP,
), element_filter=lambda: ~F.col(NESTED) | vtext("$.sensor_value", PAYLOAD).isNotNull())

CROP = Family("crop", ("crop_lifecycle", "crop_telemetry"), (
    EVENT_ID,
    Field("facility_id", "upper", required=True),
    Field("zone_id", "upper"),
    Field("crop_batch_id", "text", required=True),
    Field("crop_type", "text", required=True),
    Field("lifecycle_stage", "upper", required=True, values=LIFECYCLE_STAGES),
    Field("age_days", "number", required=True, lo=0),
    Field("health_score", "number", required=True, lo=0, hi=100),
    Field("environmental_stress_index", "number"),
    Field("ambient_temperature_celsius", "number", lo=-20),
    Field("ambient_humidity_percent", "number", lo=0, hi=100),
    Field("water_ph", "number", lo=0, hi=14),
    Field("electrical_conductivity", "number", lo=0),
    Field("is_active", "bool"),
    Field("simulation_cycle", "long", lo=0),
    TIMESTAMP,
))

IRRIGATION = Family("irrigation", ("irrigation",), (
    EVENT_ID,
    Field("facility_id", "upper", required=True),
    Field("zone_id", "upper", required=True),
    Field("irrigation_active", "bool"),
    Field("flow_rate_liters_per_minute", "number", required=True, lo=0),
    Field("pressure_kpa", "number", required=True, lo=0),
    Field("irrigation_duration_seconds", "long", required=True, lo=0),
    Field("water_delivered_liters", "number", required=True, lo=0),
    Field("nutrient_solution_delivered_liters", "number", required=True, lo=0),
    TIMESTAMP,
))

LIGHTING = Family("lighting", ("lighting",), (
    EVENT_ID,
    Field("facility_id", "upper", required=True),
    Field("zone_id", "upper", required=True),
    Field("lighting_enabled", "bool", required=True),
    Field("lighting_intensity_percent", "number", lo=0, hi=100),
    Field("photoperiod_hours", "number", lo=0, hi=24),
    Field("daily_light_integral", "number", lo=0),
    TIMESTAMP,
))

MAINTENANCE = Family("maintenance", ("maintenance",), (
    EVENT_ID,
    Field("facility_id", "upper"),
    Field("zone_id", "upper"),
    Field("equipment_id", "text", required=True),
    Field("work_order_id", "text", required=True),
    Field("maintenance_cycle", "long"),
    Field("maintenance_type", "upper", repairs=MAINTENANCE_TYPE_REPAIRS),
    Field("priority", "upper"),
    Field("maintenance_status", "upper", required=True, values=MAINTENANCE_STATUSES),
    Field("estimated_duration_minutes", "long"),
    Field("remaining_duration_minutes", "long"),
    Field("completion_percent", "number"),
    Field("is_active", "bool"),
    Field("assigned_technician", "hash", required=True),
    TIMESTAMP,
))

FACILITY = Family("facility", ("facility",), (
    EVENT_ID,
    Field("facility_id", "upper", required=True),
    Field("operating_status", "upper"),
    Field("active_zones_count", "long", required=True, lo=0, whole=True),
    Field("total_equipment_count", "long", required=True, lo=0, whole=True),
    Field("overall_health", "number", required=True, lo=0, hi=100),
    Field("power_draw_kw", "number"),
    Field("water_circulation_lph", "number"),
    Field("active_critical_alerts", "long", required=True, lo=0, whole=True),
    TIMESTAMP,
))

FAMILIES = (EQUIPMENT, ENVIRONMENTAL, CROP, IRRIGATION, LIGHTING, MAINTENANCE, FACILITY)


def _converted_sensor(values: dict[str, Column]) -> dict[str, Column]:
    """Convert sensor values to the canonical unit of their type."""
    unit = values["unit"]
    v = values["sensor_value"]
    out_v = v
    for src, (_dst, scale, offset) in UNIT_CONVERSIONS.items():
        out_v = F.when(unit == F.lit(src), (v + F.lit(offset)) * F.lit(scale)).otherwise(out_v)
    canonical = F.create_map(*[x for k, u in CANONICAL_UNITS.items() for x in (F.lit(k), F.lit(u))])
    st = values["sensor_type"]
    values = dict(values)
    values["sensor_value"] = out_v
    values["unit"] = F.coalesce(F.try_element_at(canonical, st), unit)
    return values


def _plausible_rule(values: dict[str, Column]) -> tuple[str, Column]:
    v = values["sensor_value"]
    st = values["sensor_type"]
    ok = F.lit(False)
    for t, (lo, hi) in PLAUSIBLE_RANGES.items():
        ok = F.when(st == F.lit(t), C.between(v, lo, hi)).otherwise(ok)
    return ("sensor_value_range", v.isNotNull() & ~ok)


_PROJECTIONS: dict[tuple, object] = {}


def _cached(key: tuple, build):
    """Build a list of Column expressions once per process and reuse it.

    Column expressions are unresolved trees with no tie to a DataFrame, so
    the same objects serve every plan; building them costs one call into
    the JVM per node, which adds up to seconds for the refinement rules.
    """
    if key not in _PROJECTIONS:
        _PROJECTIONS[key] = build()
    return _PROJECTIONS[key]


def _family_projections(fam: Family):
    keep = ["raw_id", "position", "received_at", "family"]
    text_cols = [f.text().alias("_t_" + f.name) for f in fam.fields]
    t = {f.name: F.col("_t_" + f.name) for f in fam.fields}
    values = {f.name: f.value(t[f.name]) for f in fam.fields}
    if fam is ENVIRONMENTAL:
        values = _converted_sensor(values)
    value_cols = [*t.values(), *[values[f.name].alias(f.name) for f in fam.fields]]
    v = {f.name: F.col(f.name) for f in fam.fields}
    rules: list[tuple[str, Column]] = []
    for f in fam.fields:
        rules += f.rules(t[f.name], v[f.name])
    if fam is ENVIRONMENTAL:
        rules.append(_plausible_rule(v))
    out = [v[f.name].cast("long").alias(f.name) if f.kind == "long" else v[f.name] for f in fam.fields]
    return keep, text_cols, value_cols, out + [C.rule_array(rules).alias("errors")]


def typed_family(elements: DataFrame, fam: Family, every: bool = False) -> DataFrame:
    """Typed rows of one family for every element copy, with `errors`.

    Keeps raw_id, position, received_at and family beside the typed fields.
    Registry checks (orphans) are added by `with_registry_rules`. The work
    is staged as three projections: lift the payload once, extract every
    field's text, then type and validate, so no variant lookup repeats.
    With `every`, elements that the family leaves to other jobs come too.
    """
    keep, text_cols, value_cols, out_cols = _cached(("family", fam.name), lambda: _family_projections(fam))
    routed = route(elements).filter(F.col("family").isin(*fam.families))
    routed = with_payload(routed)
    if fam.element_filter is not None and not every:
        routed = routed.filter(fam.element_filter())
    texts = routed.select(*keep, *text_cols)
    typed = texts.select(*keep, *value_cols)
    return typed.select(*keep, *out_cols)


def typed_table(events: DataFrame, fam: Family, more: Sequence[str] = ()) -> DataFrame:
    """Rows of a typed event table cleaned by a family's rules, with `errors`; `more` columns stay as they are."""
    def text(f: Field) -> Column:
        if f.kind == "timestamp":
            return F.date_format(f.name, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
        return F.col(f.name).cast("string")

    _, _, value_cols, out_cols = _cached(("family", fam.name), lambda: _family_projections(fam))
    texts = events.select(*more, *[text(f).alias("_t_" + f.name) for f in fam.fields])
    return texts.select(*more, *value_cols).select(*more, *out_cols)


def with_registry_rules(df: DataFrame, key: str, registry_ids: DataFrame, reason: str) -> DataFrame:
    """Append `reason` to `errors` where a non-null `key` matches no registry id.

    `registry_ids` holds one column `_rid` of trimmed ids. The registry is
    joined without a broadcast hint; the optimiser's size check decides.
    """
    ids = registry_ids.select(F.col("_rid")).distinct().withColumn("_known", F.lit(True))
    joined = df.join(ids, F.trim(df[key]) == ids["_rid"], "left")
    orphan = df[key].isNotNull() & joined["_known"].isNull()
    return joined.withColumn(
        "errors", F.when(orphan, F.concat(F.col("errors"), F.array(F.lit(reason)))).otherwise(F.col("errors"))
    ).drop("_rid", "_known")


def first_copy(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per non-null `key`: the copy smallest in `order`.

    A grouped `min_by` aggregates partially before the shuffle, so repeated
    deliveries collapse map-side.
    """
    rest = [c for c in df.columns if c != key]
    picked = (df.filter(F.col(key).isNotNull()).groupBy(key)
              .agg(F.min_by(F.struct(*rest), F.struct(*[F.col(c) for c in order])).alias("_r")))
    return picked.select(key, "_r.*")


def silver(typed: DataFrame, fam: Family) -> DataFrame:
    """Deduplicated valid rows of a family in silver column order."""
    one = first_copy(typed, "event_id", ["received_at", "raw_id", "position"])
    names = [f.name for f in fam.fields]
    return one.filter(F.size("errors") == 0).select(*names)


def quarantine_entries(typed: DataFrame, run_id: str, validated_at: Column | None = None) -> DataFrame:
    """One validation-log row per element copy and failed rule."""
    validated_at = validated_at if validated_at is not None else F.current_timestamp()
    return typed.select(
        F.col("raw_id").cast("long"), F.col("position").cast("int"),
        F.col("event_id"), F.col("family"), F.explode("errors").alias("reason"),
    ).select("raw_id", "position", "event_id", "family", "reason",
             F.lit("silver").alias("stage"), F.lit("raw_events").alias("source_table"),
             validated_at.alias("validated_at"), F.lit(run_id).alias("run_id"))


def new_run_id() -> str:
    return str(uuid.uuid4())


def _value_key(f: Field) -> str:
    repairs = "_".join(sorted(f.repairs)) if f.repairs else ""
    return f"_v_{f.name}_{f.kind}{'_' + repairs if repairs else ''}"


def _all_rule_projections():
    names = sorted({f.name for fam in FAMILIES for f in fam.fields})
    readers = {n: [one for fam in FAMILIES if n in {f.name for f in fam.fields} for one in fam.families] for n in names}
    # The log names every element's event; other fields are looked up only in elements of families that have them.
    text_cols = [(field_text(n) if n == EVENT_ID.name else F.when(F.col("family").isin(*readers[n]), field_text(n))).alias("_t_" + n)
                 for n in names]
    specs: dict[str, Field] = {}
    for fam in FAMILIES:
        for f in fam.fields:
            specs.setdefault(_value_key(f), f)
    sensor = {"sensor_value": F.col("_t_sensor_value"), "unit": F.col("_t_unit"),
              "sensor_type": F.col("_t_sensor_type")}
    conv = _converted_sensor({"sensor_value": ENVIRONMENTAL.fields[3].value(sensor["sensor_value"]),
                              "unit": ENVIRONMENTAL.fields[4].value(sensor["unit"]),
                              "sensor_type": ENVIRONMENTAL.fields[2].value(sensor["sensor_type"])})
    filters = [F.when(fam.element_filter(), F.lit(True)).otherwise(F.lit(False)).alias("_keep_" + fam.name)
               for fam in FAMILIES if fam.element_filter is not None]
    # Wide payloads are read elsewhere if they hold any known quantity.
    wide = F.coalesce(*[C.to_double(vtext("$." + k, PAYLOAD)) for k in WIDE_SENSOR_KEYS]).isNotNull()
    filters.append((wide & (F.trim(vtext("$.event_type")) == "sensor.telemetry")).alias("_wide"))
    value_cols = [*[F.col("_t_" + n) for n in names],
                  *[f.value(F.col("_t_" + f.name)).alias(k) for k, f in specs.items()],
                  conv["sensor_value"].alias("_v_conv_sensor_value"), *filters]
    errors = None
    for fam in FAMILIES:
        t = {f.name: F.col("_t_" + f.name) for f in fam.fields}
        v = {f.name: F.col(_value_key(f)) for f in fam.fields}
        if fam is ENVIRONMENTAL:
            v["sensor_value"] = F.col("_v_conv_sensor_value")
        rules: list[tuple[str, Column]] = []
        for f in fam.fields:
            rules += f.rules(t[f.name], v[f.name])
        if fam is ENVIRONMENTAL:
            rules.append(_plausible_rule(v))
        cond = F.col("family").isin(*fam.families)
        if fam.element_filter is not None:
            cond = cond & F.col("_keep_" + fam.name)
        errors = (F.when(cond, C.rule_array(rules)) if errors is None
                  else errors.when(cond, C.rule_array(rules)))
    empty = F.col("family").isin(*ENVIRONMENTAL.families) & ~F.coalesce("_wide", F.lit(False))
    errors = errors.when(empty, F.array(F.lit("sensor_value_missing")))
    asset = F.when(F.col("family") == "maintenance", F.col(_value_key(MAINTENANCE.fields[3])))
    site = F.when(F.col("family") == "facility", F.col(_value_key(FACILITY.fields[1])))
    out_cols = [C.clean_text("_t_event_id").alias("event_id"), errors.alias("errors"), asset.alias("_asset"),
                site.alias("_site")]
    return text_cols, value_cols, out_cols


def all_rule_failures(elements: DataFrame) -> DataFrame:
    """Rule failures of every family for every element copy in a single pass.

    Each distinct field's text, and each distinct (field, cleaning) value, is
    computed once in its own projection for all families that have it; the family's rule
    array is then picked by a CASE on the family over plain column
    comparisons. The bodies are parsed and scanned once however many
    families there are. Adds the columns needed for registry checks:
    `_asset` (maintenance equipment_id) and `_site` (facility event
    facility_id).
    """
    text_cols, value_cols, out_cols = _cached(("all_rules",), _all_rule_projections)
    routed = with_payload(route(elements))
    keep = ["raw_id", "position", "family"]
    texts = routed.select(*keep, NESTED, PAYLOAD, ELEMENT, *text_cols)
    values = texts.select(*keep, *value_cols)
    return values.select("raw_id", "position", "family", *out_cols)


def quarantine_log_rows(elements: DataFrame, asset_ids: DataFrame, site_ids: DataFrame, run_id: str,
                        validated_at: Column | None = None) -> DataFrame:
    """The validation log: one row per element copy and failed rule, unknown
    types and corrupt bodies included; auxiliary elements are not logged.

    `asset_ids` and `site_ids` hold one column `_rid` of trimmed registry ids.
    """
    now = validated_at if validated_at is not None else F.current_timestamp()
    fails = all_rule_failures(elements)
    a = asset_ids.select(F.col("_rid").alias("_a")).distinct().withColumn("_ka", F.lit(True))
    s = site_ids.select(F.col("_rid").alias("_s")).distinct().withColumn("_ks", F.lit(True))
    j = fails.join(a, fails["_asset"] == a["_a"], "left").join(s, fails["_site"] == s["_s"], "left")
    extra = F.array(F.when(F.col("_asset").isNotNull() & F.col("_ka").isNull(), F.lit("equipment_id_orphan")),
                    F.when(F.col("_site").isNotNull() & F.col("_ks").isNull(), F.lit("facility_id_orphan")))
    reasons = (F.when(F.col("family") == "quarantine", F.array(F.lit("unknown_type")))
               .when(F.col("errors").isNotNull(),
                     F.concat(F.col("errors"), F.filter(extra, lambda x: x.isNotNull()))))
    logged = j.select(F.col("raw_id").cast("long"), F.col("position").cast("int"), "event_id", "family",
                      F.explode(reasons).alias("reason"))
    corrupt = elements.filter("is_corrupt").select(
        F.col("raw_id").cast("long"), F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("string").alias("event_id"), F.lit(None).cast("string").alias("family"),
        F.lit("corrupt_body").alias("reason"))
    return logged.unionByName(corrupt).select(
        "raw_id", "position", "event_id", "family", "reason", F.lit("silver").alias("stage"),
        F.lit("raw_events").alias("source_table"), now.alias("validated_at"), F.lit(run_id).alias("run_id"))


def first_arrival(df: DataFrame, key: str = "event_id", arrival: str = "ingested_at") -> DataFrame:
    """One row per `key`: the copy that arrived first.

    Numbering the copies reads `key` and `arrival` only, so Spark still leaves
    every column out of the scan and the shuffle that the caller doesn't use.
    """
    order = Window.partitionBy(key).orderBy(F.col(arrival).asc_nulls_last())
    return df.withColumn("_copy", F.row_number().over(order)).filter("_copy = 1").drop("_copy")
