"""Weighted linear regression as aggregate expressions."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, lit, signum, sqrt, when

from firstrung.functions.columns import ColumnOrName, as_column
from firstrung.functions.numbers import ratio

# A variance below this fraction of the mean square is floating-point noise and is treated as zero.
_EPSILON = 1e-12


class LineFit(NamedTuple):
    """Weighted least squares fit of y on x. Statistics that cannot be estimated are null."""

    mean_x: Column
    mean_y: Column
    slope: Column
    standard_error: Column
    correlation: Column


def weighted_line_fit(
    x: ColumnOrName, y: ColumnOrName, weight: ColumnOrName
) -> LineFit:
    """Build the aggregate expressions for a weighted linear regression per group."""
    x, y, weight = as_column(x), as_column(y), as_column(weight)

    def mean(value: Column) -> Column:
        return ratio(F.sum(weight * value), F.sum(weight))

    def variance(value: Column) -> Column:
        raw_variance = mean(value * value) - mean(value) ** 2
        return when(
            raw_variance > _EPSILON * mean(value * value), raw_variance
        ).otherwise(0.0)

    covariance = mean(x * y) - mean(x) * mean(y)
    variance_x, variance_y = variance(x), variance(y)
    slope = ratio(covariance, variance_x)
    residual_variance = greatest(variance_y - slope * covariance, lit(0.0))
    correlation = signum(slope) * sqrt(
        ratio(variance_y - residual_variance, variance_y)
    )
    return LineFit(
        mean_x=mean(x),
        mean_y=mean(y),
        slope=slope,
        standard_error=sqrt(ratio(residual_variance, variance_x * (count("*") - 2))),
        # Two points are always collinear, so their correlation is not meaningful.
        correlation=when(count("*") > 2, correlation),
    )
