"""Timestamp arithmetic and ISO-8601 parsing and formatting, in UTC regardless of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d"
    r"([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?"
    r"(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?\z"
)
_OFFSET_LENGTH = len("+HH:mm")


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // MICROSECOND


def resolve_as_of(as_of: datetime | None) -> datetime:
    """Return `as_of` as a timezone-aware datetime, treating naive values as UTC and None as the current time."""
    if as_of is None:
        return datetime.now(UTC)
    return as_of if as_of.tzinfo else as_of.replace(tzinfo=UTC)


def slot_offset(ts: Column | str, width: timedelta) -> Column:
    """Return the offset of `ts` within its time slot of length `width`, in microseconds."""
    return F.pmod(F.unix_micros(ts), F.lit(to_micros(width)))


def slot_start(ts: Column | str, width: timedelta) -> Column:
    """Floor `ts` to the start of its time slot of length `width`. Slots are aligned to the epoch."""
    return F.timestamp_micros(F.unix_micros(ts) - slot_offset(ts, width))


def slot_number(ts: Column | str, width: timedelta) -> Column:
    """Return the index of the time slot of length `width` that contains `ts`, counted from the epoch."""
    return F.call_function(
        "div", F.unix_micros(ts) - slot_offset(ts, width), F.lit(to_micros(width))
    )


def shift_timestamp(ts: Column | str, delta: timedelta) -> Column:
    """Shift `ts` by a fixed duration."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(delta))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of `ts`."""
    return F.date_from_unix_date(slot_number(ts, DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of `ts`, from 0 to 23."""
    return F.pmod(slot_number(ts, HOUR), F.lit(24)).cast("int")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in whole microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def micros_to_minutes(microseconds: Column) -> Column:
    """Convert microseconds to fractional minutes."""
    return microseconds / to_micros(MINUTE)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in fractional minutes."""
    return micros_to_minutes(micros_between(start, end))


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def format_iso_timestamp(ts: Column | str) -> Column:
    """`2025-03-01T08:05:09.120000+00:00`, without the fraction when it is zero. Null is `None`."""
    wall_clock = F.timestamp_add("SECOND", slot_number(ts, SECOND), _epoch_ntz()).cast(
        "string"
    )
    micros = slot_offset(ts, SECOND)
    fraction = F.when(
        micros > 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    ).otherwise("")
    text = F.concat(
        F.replace(wall_clock, F.lit(" "), F.lit("T")), fraction, F.lit("+00:00")
    )
    return F.coalesce(text, F.lit("None"))


def parse_timestamp(text: Column) -> Column:
    """Parse `yyyy-MM-dd[(T| )HH:mm[:ss[.fraction]][Z|+HH:mm|-HH:mm]]` into a timestamp.

    Missing parts default to midnight and UTC, and fractional seconds are truncated to microseconds. Other
    formats and invalid dates return null; a plain cast would also accept `2025` or `12:30:00`.
    """
    has_offset = (F.length(text) > len("yyyy-MM-dd")) & F.substring(
        text, -_OFFSET_LENGTH, 1
    ).isin("+", "-")
    zone_length = (
        F.when(has_offset, _OFFSET_LENGTH).when(text.endswith("Z"), 1).otherwise(0)
    )
    wall_clock = text.substr(F.lit(1), F.length(text) - zone_length).try_cast(
        "timestamp_ntz"
    )
    # Apply the offset manually because Spark rejects offsets of more than 18 hours.
    offset_minutes = F.substring(text, -5, 2).try_cast("long") * 60 + F.substring(
        text, -2, 2
    ).try_cast("long")
    sign = F.when(F.substring(text, -_OFFSET_LENGTH, 1) == "-", -1).otherwise(1)
    utc_offset_micros = F.when(
        has_offset, sign * offset_minutes * to_micros(MINUTE)
    ).otherwise(0)
    local_micros = (
        (wall_clock - _epoch_ntz()).cast("decimal(18, 6)") * to_micros(SECOND)
    ).cast("long")
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        F.timestamp_micros(local_micros - utc_offset_micros),
    )
