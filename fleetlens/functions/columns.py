"""Column expressions shared by the reports.  All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statement kinds the activity collector reports: a case-insensitive prefix match
# with no trimming and no word boundary.
COLLECTED_VERBS = ("select", "with", "insert", "update", "delete", "create")
# Statement kinds the dashboards show; they add drop to the collector's list.
PANEL_VERBS = ("select", "with", "update", "delete", "insert", "drop", "create")
# Prefixes of utility statements left out of statement load.
UTILITY_PREFIXES = ("commit", "end", "begin", "show", "set")
# Whole texts of utility statements left out of the slowest-statement report.
UTILITY_TEXTS = ("begin", "commit", "end", "rollback", "set")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in fractional seconds, exact to the microsecond."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def epoch_seconds(ts: Column | str) -> Column:
    """Epoch seconds of a timestamp, rounded down."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(1_000_000)).cast("bigint")


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(epoch_seconds(ts) / 3600) * 3600)


def utc_day(clock: Column | str = "clock") -> Column:
    """UTC day of an epoch-seconds column, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(_col(clock) / 86400).cast("int"))


def utc_clock(ts: Column | str) -> Column:
    """What a clock on UTC showed at ``ts``, as a timestamp without time zone."""
    seconds = (F.unix_micros(_col(ts)).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def starts_with_any(text: Column | str, prefixes: Iterable[str]) -> Column:
    """True when ``text``, lower-cased, starts with one of ``prefixes``.

    NULL text gives NULL, which filters drop."""
    low = F.lower(_col(text))
    cond = None
    for p in prefixes:
        c = low.startswith(p)
        cond = c if cond is None else (cond | c)
    return cond


def round_half_away(x: Column | str, digits: int = 0) -> Column:
    """Round the shortest decimal form of a double, halves away from zero."""
    return F.round(_col(x).cast("double"), digits)


def round_twice_half_away(x: Column | str) -> Column:
    """Round to two places, then to an integer, halves away from zero both
    times (2.495 gives 3), as the export layout does."""
    return F.round(round_half_away(x, 2), 0).cast("bigint")


def full_timestamp(text: Column) -> Column:
    """An ISO-8601 text with date, time and offset as a timestamp; NULL for anything less,
    which a plain cast would fill up with today's date or the session's offset."""
    whole = text.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$")
    return F.when(whole, text.try_cast("timestamp"))


def iso_micros_text(ts: Column | str) -> Column:
    """ISO-8601 UTC text with microseconds, e.g. ``2026-11-02T00:00:00.000000Z``."""
    text = utc_clock(ts).cast("string")
    micros = F.lpad(F.pmod(F.unix_micros(_col(ts)), F.lit(1_000_000)).cast("string"), 6, "0")
    return F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("."), micros, F.lit("Z"))


def postgres_timestamp_text(ts: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS[.ffffff]+00`` in UTC, trailing fraction zeros dropped,
    the way a timestamptz prints as text under a UTC session."""
    return F.concat(utc_clock(ts).cast("string"), F.lit("+00"))


# Texts read as true and as false when a value is turned into 0/1.
TRUE_WORDS = ("true", "t", "yes", "y", "on", "up", "running", "enabled", "available")
FALSE_WORDS = ("false", "f", "no", "n", "off", "down", "unused", "disabled", "unavailable")


def bool_to_decimal(text: Column | str) -> Column:
    """'1' for true-like words or non-zero numbers, '0' for false-like words or
    zero, NULL for anything else."""
    low = F.lower(_col(text))
    num = low.try_cast("double")
    return (F.when(low.isin(*TRUE_WORDS), F.lit("1"))
            .when(low.isin(*FALSE_WORDS), F.lit("0"))
            .when(num.isNotNull() & ~F.isnan(num) & (num != 0), F.lit("1"))
            .when(num == 0, F.lit("0")))


def clean_error_text(text: Column | str) -> Column:
    """Remove apostrophes and newlines, then keep the first 255 characters."""
    return F.substring(F.translate(_col(text), "'\n", ""), 1, 255)


def map_code_labels(code: Column | str, labels: dict[int, str]) -> Column:
    """Label coded values; unmapped values pass through as decimal text."""
    c = _col(code)
    mapping = F.create_map(*[x for k, v in labels.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, c), c.cast("string"))


# Seconds per unit of a period text such as '7d' (bare integers are seconds).
PERIOD_UNITS = {"s": 1, "m": 60, "h": 3600, "d": 86400, "w": 604800}


def parse_period_seconds(text: Column | str) -> Column:
    """Seconds of a period text like ``30s``, ``7d`` or ``90``; NULL if it does
    not parse."""
    t = _col(text)
    m = F.regexp_extract(t, r"^([0-9]+)([smhdw]?)$", 1)
    u = F.regexp_extract(t, r"^([0-9]+)([smhdw]?)$", 2)
    mult = F.coalesce(
        F.try_element_at(F.create_map(*[x for k, v in PERIOD_UNITS.items()
                                          for x in (F.lit(k), F.lit(v))]), u),
        F.when(u == "", F.lit(1)))
    return F.when(m != "", m.try_cast("bigint") * mult)
