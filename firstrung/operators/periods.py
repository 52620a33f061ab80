"""Validity periods for a type 2 slowly changing dimension (SCD2), built from observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    lead,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from firstrung.operators.ranking import deduplicate_by_key
from firstrung.sinks.tables import get_shuffle_partitions

# Keys with fewer rows than this are cheap enough to process in a single task.
HOT_KEY_ROWS = 10_000
_SAMPLE_FRACTION = 0.01


def build_validity_periods(
    observations: DataFrame,
    key: str,
    order_cols: Sequence[str],
    tracked_cols: Sequence[str],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key and maximal run of equal `tracked_cols` values. Keys must not be null.

    `order_cols` is a timestamp followed by tie-breakers; the last observation per timestamp is kept.
    A period runs from `valid_from` to `valid_to`, the next period's start (null for the last period).
    `versions` counts its observations, and `passthrough_cols` take their values from the last one.

    To avoid sorting a hot key's full history in one task, it is split into equal range partitions
    (`lane`) and periods are built within each. Only a partition's first and last periods can merge
    across boundaries, so only those are shuffled to a shared partition.
    """

    def to_initial_periods(df: DataFrame) -> DataFrame:
        return deduplicate_by_key(df, [key, order_cols[0]], order_cols).withColumns(
            {
                "lane": lit(0),
                "valid_from": col(order_cols[0]),
                "valid_to": lit(None).cast("timestamp"),
                "versions": lit(1),
            }
        )

    hot_keys = find_hot_keys(observations, key)
    is_hot = col(key).isin(hot_keys)
    unskewed = to_initial_periods(observations.filter(~is_hot).repartition(key))
    periods = _merge_adjacent_periods(unskewed, key, tracked_cols, passthrough_cols)
    if hot_keys:
        range_partitioned = (
            to_initial_periods(observations.filter(is_hot))
            .repartitionByRange(
                get_shuffle_partitions(observations.sparkSession), key, "valid_from"
            )
            .withColumn("lane", spark_partition_id())
        )
        is_interior = (col("period") > 1) & col("valid_to").isNotNull()
        merge_partition = when(is_interior, col("lane"))
        partial_periods = _merge_adjacent_periods(
            range_partitioned, key, tracked_cols, passthrough_cols
        ).withColumn("lane", merge_partition)
        periods = periods.unionByName(
            _merge_adjacent_periods(
                partial_periods, key, tracked_cols, passthrough_cols
            )
        )
    return periods.select(
        key, "valid_from", "valid_to", *tracked_cols, "versions", *passthrough_cols
    )


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the values of `key`, including null, that are frequent enough to split across tasks.

    The list is capped at the shuffle partition count, so any omitted key has less than one task's
    share of the rows. A sampled estimate is enough: it affects partitioning, never the result.
    """
    hot_key_counts = (
        df.select(key)
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(key)
        .count()
        .filter(col("count") >= HOT_KEY_ROWS * _SAMPLE_FRACTION)
        .orderBy(desc("count"))
    )
    return [
        row[key] for row in hot_key_counts.take(get_shuffle_partitions(df.sparkSession))
    ]


def _merge_adjacent_periods(
    periods: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Per key and `lane`, close each open period at the next, or merge them if their values match."""
    window = Window.partitionBy(key, "lane").orderBy("valid_from")
    tracked_values = struct(*tracked_cols)
    previous_is_open = lag("valid_to").over(window).isNull()
    is_continuation = previous_is_open & tracked_values.eqNullSafe(
        lag(tracked_values).over(window)
    )
    flagged = periods.withColumns(
        {
            "starts_period": ~is_continuation,
            "valid_to": coalesce("valid_to", lead("valid_from").over(window)),
        }
    )
    return (
        flagged.withColumn(
            "period", F.sum(col("starts_period").cast("int")).over(window)
        )
        .groupBy(key, "lane", "period", *tracked_cols)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.sum("versions").alias("versions"),
            *(
                max_by(name, "valid_from").alias(name)
                for name in ("valid_to", *passthrough_cols)
            ),
        )
    )
