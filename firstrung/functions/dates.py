"""UTC date expressions computed from epoch values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    datediff,
    floor,
    lit,
    pmod,
    substring,
    unix_micros,
    when,
)

from firstrung.functions.columns import ColumnOrName, as_column
from firstrung.functions.numbers import whole_number

MILLIS_PER_DAY = 86_400_000
MICROS_PER_DAY = 1000 * MILLIS_PER_DAY

# Inclusive bounds of the years 1 to 9999.
_MIN_EPOCH_MILLIS = -62_135_596_800_000
_MAX_EPOCH_MILLIS = 253_402_300_799_999


def is_valid_epoch_millis(millis: ColumnOrName) -> Column:
    """Check whether epoch milliseconds (double) round to a time in the years 1 to 9999.

    Compares the raw value with constants so the predicate can be pushed down to the Parquet scan.
    """
    millis = as_column(millis)
    return (millis > _MIN_EPOCH_MILLIS - 0.5) & (millis < _MAX_EPOCH_MILLIS + 0.5)


def epoch_millis(millis: ColumnOrName) -> Column:
    """Round epoch milliseconds (double) to a bigint; null outside the years 1 to 9999."""
    return when(is_valid_epoch_millis(millis), whole_number(millis))


def date_of_millis(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds (double) to a UTC date; null outside the years 1 to 9999."""
    return date_from_unix_date(floor(epoch_millis(millis) / MILLIS_PER_DAY).cast("int"))


def date_of_timestamp(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to a UTC date."""
    micros = unix_micros(timestamp)
    midnight_micros = micros - pmod(micros, lit(MICROS_PER_DAY))
    return date_from_unix_date((midnight_micros / MICROS_PER_DAY).cast("int"))


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the calendar days from `start` to `end`; negative if `end` is earlier."""
    return datediff(end, start).cast("bigint")


def month_label(date: ColumnOrName) -> Column:
    """Format a date as 'YYYY-MM'."""
    return substring(as_column(date).cast("string"), 1, len("YYYY-MM"))
