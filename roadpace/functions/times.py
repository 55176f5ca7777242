"""Event-time expressions. Dates, hours and labels are in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    regexp_replace,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

HOUR = 3_600
DAY = 86_400

# yyyy-MM-dd'T'HH:mm:ss.SSSXXX: one to three fractional digits, then Z or an offset.
_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{1,3}(?:Z|[+-]\d\d:\d\d)\z"
)


def parse_time(text: str) -> Column:
    """Parse a column of ISO 8601 tracker timestamps, returning null for malformed or nonexistent times."""
    return expr(
        f"CASE WHEN `{text}` RLIKE r'{_ISO_TIMESTAMP_PATTERN}' THEN try_cast(`{text}` AS TIMESTAMP) END"
    )


def period_index(time: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of length `seconds` between the epoch and `time`."""
    return floor(unix_seconds(time) / seconds)


def period_start(time: Column | str, seconds: int) -> Column:
    """Round `time` down to a multiple of `seconds` since the epoch."""
    return timestamp_seconds(period_index(time, seconds) * seconds)


def utc_date(time: Column | str) -> Column:
    return date_from_unix_date(period_index(time, DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    return pmod(period_index(time, HOUR), lit(24)).cast("int")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from `start` to `end`, rounded towards negative infinity."""
    return unix_millis(timestamp_micros(micros_between(start, end)))


def format_utc_timestamp(time: Column | str) -> Column:
    """Format `time` as yyyy-MM-dd HH:mm:ss, truncating fractional seconds."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("SECOND", unix_seconds(time), epoch).cast("string")


def format_second_label(time: Column | str) -> Column:
    """Format `time` as MM-dd-yyyy HH:mm:ss, the label used for the per-second categorical feature."""
    return regexp_replace(format_utc_timestamp(time), r"^(.+?)-(\d\d-\d\d) ", "$2-$1 ")


def parse_second_label(label: Column) -> Column:
    """Parse a `format_second_label` string into epoch seconds, or null if it does not round-trip."""
    time = regexp_replace(label, r"^(\d\d-\d\d)-(\S+) (.*)", "$2-$1T$3Z").try_cast(
        "timestamp"
    )
    return when(format_second_label(time) == label, unix_seconds(time))
