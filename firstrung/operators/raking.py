"""Raking (iterative proportional fitting) of groups to common marginals (Deming and Stephan, 1940).

A raked weight is always a row factor times a column factor, and the row factor is derived from the
column factors and that row's counts. The only state between iterations is therefore one number per
group and column. Each iteration aggregates the same materialized rows, so lineage does not grow.
"""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    from_json,
    lit,
    map_from_arrays,
    zip_with,
)

from firstrung.functions.columns import string_array
from firstrung.functions.numbers import sum_or_zero
from firstrung.operators.bounded import collect_at_most
from firstrung.sinks.scratch import materialize

MAX_GROUPS = 10_000

# Maps each group to an array with one value per column.
_ColumnValuesByGroup = dict[int, np.ndarray]


def rake(
    cells: DataFrame,
    group: str,
    row: str,
    column: str,
    column_values: Sequence[str],
    count: str,
    passes: int,
) -> DataFrame:
    """Add a per-unit `weight` to each (group, row, column) cell.

    Within every group, each iteration scales the rows and then the columns to match the pooled
    marginal proportions. Categories missing from a group are skipped for that group. Groups must be
    low-cardinality integers, such as years; the number of row categories is unbounded.
    """
    counts = [sum_or_zero(count, where=col(column) == value) for value in column_values]
    crosstab = materialize(
        cells.groupBy(col(group).alias("group"), col(row).alias("row"))
        .agg(array(*counts).alias("counts"), F.sum(count).alias("total"))
        .withColumn("pooled_total", F.sum("total").over(Window.partitionBy("row")))
    )
    unweighted = _column_totals(crosstab, len(column_values), lit(1.0))
    pooled = sum(unweighted.values())
    targets = {
        key: marginals.sum() * pooled / pooled.sum()
        for key, marginals in unweighted.items()
    }
    previous_factors = factors = {key: np.ones(len(column_values)) for key in targets}
    for _ in range(passes):
        previous_factors, totals = factors, _row_step(
            crosstab, len(column_values), factors
        )
        factors = {
            key: targets[key] / np.where(totals[key], totals[key], 1) for key in targets
        }

    weights = crosstab.select(
        col("group").alias(group),
        col("row").alias(row),
        _row_factor(previous_factors).alias("row_factor"),
        map_from_arrays(
            string_array(column_values), _lookup_group_factors(factors)
        ).alias("column_factors"),
    )
    weight = col("row_factor") * col("column_factors")[col(column)]
    return cells.join(weights, [group, row]).select(
        *cells.columns, weight.alias("weight")
    )


def _row_step(
    crosstab: DataFrame, num_columns: int, factors: _ColumnValuesByGroup
) -> _ColumnValuesByGroup:
    """Return the column totals weighted by the row factors derived from the column `factors`."""
    scaled = crosstab.withColumn("row_factor", _row_factor(factors))
    return _column_totals(scaled, num_columns, col("row_factor"))


def _row_factor(factors: _ColumnValuesByGroup) -> Column:
    """Compute the row factor without scaling to the group total, which the column step restores."""
    weighted = zip_with(
        "counts", _lookup_group_factors(factors), lambda count, factor: count * factor
    )
    return col("pooled_total") / aggregate(weighted, lit(0.0), lambda acc, x: acc + x)


def _lookup_group_factors(factors: _ColumnValuesByGroup) -> Column:
    factors_json = json.dumps(
        {key: group_factors.tolist() for key, group_factors in factors.items()}
    )
    return from_json(lit(factors_json), "map<string,array<double>>")[
        col("group").cast("string")
    ]


def _column_totals(
    crosstab: DataFrame, num_columns: int, row_weight: Column
) -> _ColumnValuesByGroup:
    sums = array(*(F.sum(col("counts")[i] * row_weight) for i in range(num_columns)))
    groups = collect_at_most(
        crosstab.groupBy("group").agg(sums), MAX_GROUPS, "groups to rake"
    )
    return {key: np.array(totals) for key, totals in groups}
