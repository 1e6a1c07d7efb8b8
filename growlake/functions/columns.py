"""Column expressions shared by the cleansing, validation and scoring jobs.

Everything here returns a `Column` built from Spark built-ins, so it stays
inside whole-stage code generation and works the same in batch and
streaming plans.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from growlake.functions.lookups import MISSING_TOKENS, STATUS_REPAIRS


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_trim(c: str | Column) -> Column:
    return F.upper(F.trim(col(c)))


def lower_trim(c: str | Column) -> Column:
    return F.lower(F.trim(col(c)))


def is_missing(c: str | Column) -> Column:
    """True when the text is null, blank, N/A or Unknown after trimming (any case)."""
    return col(c).isNull() | upper_trim(c).isin(*MISSING_TOKENS)


def clean_text(c: str | Column) -> Column:
    """Trim text and turn the missing-value tokens into null."""
    return F.when(~is_missing(c), F.trim(col(c)))


def clean_upper(c: str | Column) -> Column:
    return F.upper(clean_text(c))


def clean_lower(c: str | Column) -> Column:
    return F.lower(clean_text(c))


def repair(c: Column, repairs: Mapping[str, str]) -> Column:
    """Replace known misspellings; other values pass through."""
    out = c
    for wrong, right in repairs.items():
        out = F.when(c == F.lit(wrong), F.lit(right)).otherwise(out)
    return out


def normalize_status(c: str | Column) -> Column:
    """Operating status trimmed, upper-cased and with known typos repaired."""
    return repair(upper_trim(c), STATUS_REPAIRS)


def status_bucket(c: str | Column, known: Iterable[str]) -> Column:
    """A normalised status, or OTHER for null and unlisted values."""
    c = col(c)
    return F.when(c.isin(*known), c).otherwise(F.lit("OTHER"))


def to_double(c: str | Column) -> Column:
    """Read numeric text as a double; anything else (NaN and infinities too) is null."""
    text = col(c).cast("string")
    d = F.when(text.rlike(r"[0-9.]\s*$"), text.try_cast("double"))  # Java also reads a type suffix, as in 700d
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def to_long(c: str | Column) -> Column:
    """Read whole-number text as a long; fractional or unreadable text is null."""
    d = to_double(c)
    return F.when(d == F.floor(d), d.try_cast("long"))


def to_bool(c: str | Column) -> Column:
    """Boolean from JSON booleans or text true/yes/y and false/no/n in any case."""
    t = F.lower(F.trim(col(c)))
    return F.when(t.isin("true", "yes", "y"), F.lit(True)).when(t.isin("false", "no", "n"), F.lit(False))


def parse_event_time(c: str | Column) -> Column:
    """ISO 8601 text as a UTC instant, or all-digit text as epoch seconds.

    Text without a zone designator is read as UTC. Anything else is null.
    """
    t = F.trim(col(c))
    digits = t.rlike(r"^[0-9]+$")
    has_zone = t.rlike(r"([zZ]|[+-][0-9]{2}(:?[0-9]{2})?)$")
    iso = F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"),
                 F.when(has_zone, t).otherwise(F.concat(t, F.lit("Z"))))
    epoch = F.timestamp_micros(F.try_multiply(t.try_cast("long"), F.lit(1_000_000)))
    return F.when(digits, epoch).otherwise(iso.try_cast("timestamp"))


def round_half_up(c: str | Column, places: int) -> Column:
    """floor(x * 10^n + 0.5) / 10^n on doubles; nulls stay null."""
    scale = float(10 ** places)
    return F.floor(col(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def sha256_hex(c: str | Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text; null stays null."""
    return F.sha2(col(c), 256)


def rule_array(rules: Iterable[tuple[str, Column]]) -> Column:
    """Names of the failed rules, in the order given.

    Each rule is (name, failed) where `failed` is a boolean Column; a null
    `failed` counts as passing, so callers state null handling explicitly.
    """
    items = [F.when(failed, F.lit(name)) for name, failed in rules]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def between(c: Column, lo: float, hi: float) -> Column:
    return (c >= F.lit(lo)) & (c <= F.lit(hi))


def utc_date(c: str | Column) -> Column:
    """UTC calendar date of an instant (the session time zone is UTC)."""
    return F.to_date(col(c))


def local_time(c: str | Column, offset_hours: int) -> Column:
    """Farm-local wall time as a timestamp shifted by a fixed offset."""
    return col(c) + F.make_interval(hours=F.lit(offset_hours))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Fractional seconds from `earlier` to `later`."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(1_000_000.0)


def kpi_columns(value: Column, target: float, meets: Column) -> list[Column]:
    """The value / target / meets_target triple every KPI returns."""
    return [value.cast("double").alias("value"), F.lit(float(target)).alias("target"),
            meets.alias("meets_target")]
