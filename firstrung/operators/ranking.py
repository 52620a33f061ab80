"""Ranks and running totals that avoid sorting a whole table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    max_by,
    min_by,
    row_number,
    shiftright,
    struct,
)

from firstrung.functions.columns import ColumnOrName


def total_over(value: ColumnOrName, *keys: str) -> Column:
    """Return the sum of `value` over a window partitioned by `keys`.

    Rows with equal keys are shuffled to one task, so use this only on small aggregates (one row per
    day, class or distinct count), not on inputs that grow with the data volume.
    """
    return F.sum(value).over(Window.partitionBy(*keys))


def running_total(value: ColumnOrName, order_col: ColumnOrName, *keys: str) -> Column:
    """Return the inclusive cumulative sum of `value`. The size limits of `total_over` apply."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value).over(window)


def with_exclusive_running_total(
    df: DataFrame, output_col: str, value: Column, order_col: str, *keys: str
) -> DataFrame:
    """Add the sum of `value` over the rows with the same keys and a smaller `order_col`.

    `order_col` must hold integers that are distinct per key, and is bucketed into ranges of 65,536.
    Only the bucket totals are shuffled to one task, so a single key may hold all rows. Keys must not
    be null, and the input is read twice.
    """
    bucketed = df.withColumn("range", shiftright(order_col, 16))
    bucket_totals = bucketed.groupBy(*keys, "range").agg(F.sum(value).alias("total"))
    offset = running_total("total", "range", *keys) - col("total")
    return (
        bucketed.join(
            bucket_totals.select(*keys, "range", offset.alias(output_col)),
            [*keys, "range"],
        )
        .withColumn(
            output_col,
            col(output_col) + running_total(value, order_col, *keys, "range") - value,
        )
        .drop("range")
    )


def rank_top_n(df: DataFrame, order_cols: Sequence[Column], n: int) -> DataFrame:
    """Return the top `n` rows of a total ordering, ranked from 1 in a leading `place` column.

    Each task keeps only its local top `n` rows, and only those are merged.
    """
    top_rows = df.orderBy(*order_cols).limit(n)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_cols)).alias("place"), "*"
    )


def value_rank_counts(df: DataFrame, value_col: str, *keys: str) -> DataFrame:
    """Compute rank counts for each distinct value of `value_col` among rows with the same keys.

    Returns the keys, the value, and the numbers of rows that are `tied` on it, `below` it and
    `above` it. Only this histogram is sorted. For counts it stays small: n distinct counts sum to
    at least n * (n - 1) / 2, so a trillion rows yield no more than 1.5 million of them.
    """
    histogram = df.groupBy(*keys, value_col).agg(count("*").alias("tied"))
    cumulative = running_total("tied", value_col, *keys)
    return histogram.withColumns(
        {
            "below": cumulative - col("tied"),
            "above": total_over("tied", *keys) - cumulative,
        }
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], latest: bool = True
) -> DataFrame:
    """Return the latest row per key by `order_cols`, or the earliest if `latest` is false.

    Uses an aggregation, so each task reduces a hot key to one row before the shuffle.
    """
    agg_func = max_by if latest else min_by
    payload = struct(*(column for column in df.columns if column not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_func(payload, struct(*order_cols)).alias("best")
    )
    return deduplicated.select(*keys, "best.*").select(*df.columns)
