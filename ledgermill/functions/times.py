"""Conversions for the three ledgers' time formats, all independent of the session time zone.

A Hedera consensus time is a key with nanosecond precision. Spark timestamps only have microsecond
precision, so joins and sorts always use ``consensus_nanos`` instead of a timestamp.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    find_in_set,
    floor,
    length,
    lit,
    lpad,
    pmod,
    rpad,
    substring,
    substring_index,
    timestamp_micros,
    timestamp_seconds,
    unix_seconds,
    when,
)

from ledgermill.functions.columns import ColumnOrName, as_column, integer_divide

NANOS_PER_SECOND = 10**9
_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400

_CONSENSUS_TIME_PATTERN = r"\A\d{1,10}(\.\d{1,9})?\z"

# An XRP close time looks like "2024-Jan-05 07:08:09.000000000 UTC"; the fraction is optional.
_MONTHS = "Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"
_CLOSE_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-...-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})? UTC\z"
)


def consensus_nanos(text: ColumnOrName) -> Column:
    """Parse ``seconds[.fraction]`` as exact nanoseconds; null if malformed or beyond 64 bits."""
    text = as_column(text)
    seconds = substring_index(text, ".", 1)
    fraction = rpad(substring(text, length(seconds) + 2, 9), 9, "0")
    return when(
        text.rlike(_CONSENSUS_TIME_PATTERN),
        concat(seconds, fraction).try_cast("bigint"),
    )


def consensus_text(nanos: ColumnOrName) -> Column:
    """Format nanoseconds as ``seconds.fraction`` with nine fractional digits."""
    nanos = as_column(nanos)
    fraction = lpad((nanos % NANOS_PER_SECOND).cast("string"), 9, "0")
    return concat(
        integer_divide(nanos, NANOS_PER_SECOND).cast("string"), lit("."), fraction
    )


def nanos_to_timestamp(nanos: ColumnOrName) -> Column:
    """Convert epoch nanoseconds to a timestamp, truncating to microseconds."""
    return timestamp_micros(integer_divide(nanos, 1000))


def consensus_date(text: ColumnOrName) -> Column:
    """Return the UTC date of a consensus time."""
    return _epoch_seconds_to_date(substring_index(text, ".", 1).try_cast("bigint"))


def nanos_to_epoch_minute(nanos: ColumnOrName) -> Column:
    """Convert nanoseconds to epoch minutes. Network throughput bounds the row count per minute."""
    return integer_divide(nanos, 60 * NANOS_PER_SECOND)


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """The instant of text like ``2024-01-05T07:08:09Z``."""
    return as_column(text).try_cast("timestamp_ltz")


def iso_date(text: ColumnOrName) -> Column:
    """Return the UTC date of an ISO 8601 timestamp."""
    return _epoch_seconds_to_date(unix_seconds(parse_iso_timestamp(text)))


def parse_iso_hour(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp and truncate it to the UTC hour."""
    seconds = unix_seconds(parse_iso_timestamp(text))
    return timestamp_seconds(seconds - pmod(seconds, lit(_SECONDS_PER_HOUR)))


def close_date(text: ColumnOrName) -> Column:
    """Return the date of an XRP close time; null unless it is valid and in exactly that format."""
    text = as_column(text)
    month = find_in_set(substring(text, 6, 3), lit(_MONTHS))
    date_string = concat(
        substring(text, 1, 5), month.cast("string"), substring(text, 9, 3)
    )
    return when(text.rlike(_CLOSE_TIME_PATTERN), date_string.try_cast("date"))


def _epoch_seconds_to_date(seconds: Column) -> Column:
    return date_from_unix_date(floor(seconds / _SECONDS_PER_DAY).try_cast("int"))
