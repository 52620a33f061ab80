"""Arithmetic expressions that round exactly and avoid overflow and runtime errors."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, signum, try_divide, try_mod, when

from firstrung.functions.columns import ColumnOrName, as_column

_BIGINT_LIMIT = 2.0**63
_ALMOST_HALF = math.nextafter(0.5, 0)
# Spark limits a high-precision decimal quotient to scale 6, and rounding needs one guard digit.
_MAX_DECIMALS = 5


def whole_number(value: ColumnOrName) -> Column:
    """Round a double to a bigint, half away from zero; null if outside the bigint range.

    Shifting away from zero by the largest double below 0.5 and then truncating is exact for every
    double. It avoids the decimal string conversion that `round` performs.
    """
    value = as_column(value)
    rounded = (value + signum(value) * _ALMOST_HALF).cast("bigint")
    return when((value >= -_BIGINT_LIMIT) & (value < _BIGINT_LIMIT), rounded)


def exact_sum(value: ColumnOrName) -> Column:
    """Sum bigints as decimals so that an extreme outlier cannot overflow the total."""
    return F.sum(as_column(value).cast("decimal(20,0)"))


def sum_or_zero(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum counts, optionally only over rows matching `where`; 0 if there are none."""
    value = as_column(value)
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles; null if the denominator is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as an unrounded percentage of `total`; null if `total` is zero."""
    return ratio(as_column(part).cast("double") * 100, total)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int = 1
) -> Column:
    """Divide two integers exactly, rounding half away from zero; null if the denominator is zero.

    Rounding an ordinary quotient causes double rounding, which can shift values close to a tie.
    Instead, the quotient is truncated exactly to `decimals + 1` places before rounding.
    """
    if not 0 <= decimals <= _MAX_DECIMALS:
        raise ValueError(
            f"decimals must be between 0 and {_MAX_DECIMALS}, not {decimals}"
        )
    scale_factor = 10 ** (decimals + 1)
    scaled = as_column(numerator).cast("decimal(30,0)") * scale_factor
    divisor = as_column(denominator).cast("decimal(20,0)")
    truncated = try_divide(scaled - try_mod(scaled, divisor), divisor) / scale_factor
    return F.round(truncated, decimals).cast("double")


def rounded_percent(
    part: ColumnOrName, total: ColumnOrName, decimals: int = 1
) -> Column:
    """Return one count as a percentage of another, rounded as in `rounded_ratio`."""
    return rounded_ratio(as_column(part) * 100, total, decimals)
