"""Time helpers. Every calendar value is computed in UTC, whatever the
session time zone, by working on epoch microseconds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instants accepted from payloads: date, 'T', time with optional
# fraction, and a zone that is 'Z' or a +hh:mm / -hh:mm offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"

_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def is_iso_instant(text: Column) -> Column:
    """True when the text is an ISO-8601 instant with a zone and a valid date."""
    return text.rlike(ISO_INSTANT_PATTERN) & parse_instant(text).isNotNull()


def parse_instant(text: Column) -> Column:
    """Parse ISO-8601 text with a 'Z' or offset zone to a timestamp (instant).

    Text without a zone, in another layout, or with an impossible date gives
    null; nothing raises.
    """
    return F.when(
        text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(text)
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    micros = F.unix_micros(ts)
    return F.date_from_unix_date(F.floor(micros / _MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23) of an instant in UTC."""
    micros = F.unix_micros(ts)
    return F.pmod(F.floor(micros / _MICROS_PER_HOUR), F.lit(24)).cast("int")


def wall_clock(ts: Column, tz: str) -> Column:
    """An instant whose UTC calendar fields are those of ``ts`` in time zone ``tz``."""
    return F.from_utc_timestamp(ts, tz)


def utc_hour_bucket(ts: Column) -> Column:
    """Number of whole UTC hours since the epoch, a bucket that sorts like ts."""
    return F.floor(F.unix_micros(ts) / _MICROS_PER_HOUR)


def utc_minute_bucket(ts: Column) -> Column:
    """Number of whole UTC minutes since the epoch, a bucket that sorts like ts."""
    return F.floor(F.unix_micros(ts) / _MICROS_PER_MINUTE)


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_micros(utc_hour_bucket(ts) * _MICROS_PER_HOUR)


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def utc_text(ts: Column) -> Column:
    """An instant as text in UTC without a zone, such as '2024-01-02 03:04:05.678'."""
    micros = F.unix_micros(ts)
    zero = F.lit(0)
    seconds = (F.pmod(micros, F.lit(_MICROS_PER_DAY)) / F.lit(1_000_000).cast("decimal(8,0)")).cast("decimal(18,6)")
    time_of_day = F.make_dt_interval(zero, zero, zero, seconds)
    return (utc_date(ts).cast("timestamp_ntz") + time_of_day).cast("string")


def parse_stored(text: Column) -> Column:
    """Parse a time as databases write it. Without an offset it is taken as UTC."""
    full = F.when(text.rlike(r"[+-]\d{2}\z"), F.concat(text, F.lit(":00")))
    full = full.when(text.rlike(r"(Z|[+-]\d{2}:\d{2})\z"), text)
    return F.to_timestamp(full.otherwise(F.concat(text, F.lit("Z"))))
