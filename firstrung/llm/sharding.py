"""A reproducible shuffle into shards, in built-in functions alone.

The rows are numbered from 0 to n - 1, and a Feistel network permutes these numbers. It works on the
smallest square that holds them; a result beyond n - 1 is fed in again until it falls in range
(Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002). The permuted positions are dealt
to the shards in turn. So a row's shard and slot follow from its number and the seed, and the next
epoch's order needs no new numbering.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    broadcast,
    call_function,
    col,
    isnull,
    lit,
    pmod,
    raise_error,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from firstrung.llm.text import all_columns, unique_column_name
from firstrung.operators.ranking import running_total
from firstrung.sinks.scratch import materialize

FEISTEL_ROUNDS = 6
# Rows are numbered within 2 ** 14 ranges of a hash. That bounds the table of their sizes, which is
# summed in one task and broadcast. The numbers do not depend on it.
RANGE_BITS = 14
# A longer walk needs a square with more spare places than this. There each step leaves the range
# with a chance below 1 in 16, so that one row in 2 ** 256 would raise an error.
_MAX_CYCLE_WALK_STEPS = 64


def assign_shards(
    rows: DataFrame, shards: int, seed: int = 0, keys: Sequence[str] | None = None
) -> DataFrame:
    """Add each row's `row_number`, its `shard` from 0, and its `slot` there, without gaps.

    The shards' row counts are at most one apart. The result depends on the rows and the seed, not
    on how they are stored. Naming `keys` that tell most rows apart, such as an id, lets the
    counting pass skip all other columns. The rows are shuffled once.

    Nulls are values like any other, rows that tie on the keys are ordered by their content, and
    repeated rows each get a place. With fewer rows than shards, the last shards stay empty, and
    without rows all do. A row's size plays no part. Columns with the three names are replaced.
    """
    numbered, count = number_rows(rows, keys)
    shard, slot = get_shard_and_slot(col("row_number"), count, shards, seed)
    return numbered.withColumns({"shard": shard, "slot": slot})


def number_rows(
    rows: DataFrame, keys: Sequence[str] | None = None
) -> tuple[DataFrame, int]:
    """The rows with a `row_number` from 0 in the order of a hash of their keys, and their count."""
    content = _hash_columns(all_columns(rows))
    order = _hash_columns([col(key) for key in keys]) if keys else content
    part = unique_column_name(rows, "hash_range")
    before = unique_column_name(rows, "rows_before")
    ranged = rows.withColumn(part, shiftright(order, 64 - RANGE_BITS))

    sizes = materialize(ranged.groupBy(part).count())
    (count,) = sizes.agg(F.sum("count")).first()
    starts = sizes.select(
        part, (running_total("count", part) - col("count")).alias(before)
    )
    number = col(before) + F.row_number().over(
        Window.partitionBy(part).orderBy(order, content)
    )
    numbered = ranged.join(broadcast(starts), part).withColumn("row_number", number - 1)
    return numbered.drop(part, before), count or 0


def get_shard_and_slot(
    row_number: Column, count: int, shards: int, seed: int = 0
) -> tuple[Column, Column]:
    """The shard and the slot of a row, computed from its number among `count` rows."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    position = permute_index(row_number, count, seed)
    return (position % shards).cast("int"), _integer_divide(position, shards)


def permute_index(number: Column, count: int, seed: int = 0) -> Column:
    """Where the seed's permutation of 0 to `count` - 1 takes a number."""
    side = math.isqrt(max(count - 1, 0)) + 1

    def feistel_step(value: Column, step: Column) -> Column:
        left = _integer_divide(value, side)
        right = value % side
        noise = pmod(xxhash64(lit(seed).cast("bigint"), step, right), lit(side))
        return right * side + (left + noise) % side

    def encipher(value: Column) -> Column:
        return aggregate(sequence(lit(1), lit(FEISTEL_ROUNDS)), value, feistel_step)

    def walk_on(value: Column, _: Column) -> Column:
        return when(value < count, value).otherwise(encipher(value))

    def arrived(value: Column) -> Column:
        return when(value < count, value).otherwise(
            raise_error("a cycle walk did not end")
        )

    steps = array_repeat(lit(0), min(side * side - count, _MAX_CYCLE_WALK_STEPS))
    return aggregate(steps, encipher(number.cast("bigint")), walk_on, arrived)


def write_shards(assigned: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the result of `assign_shards` to a new folder, as `shard=S/part=P/` in slot order.

    Slot s is row s % rows_per_file of part s // rows_per_file. Many tasks write one shard.
    """
    part = unique_column_name(assigned, "part")
    (
        assigned.withColumn(part, _integer_divide(col("slot"), rows_per_file))
        .repartition("shard", part)
        .sortWithinPartitions("shard", part, "slot")
        .write.parquet(path, partitionBy=["shard", part])
    )


def _hash_columns(columns: Sequence[Column]) -> Column:
    """Casting admits maps, and the flags keep (null, x) apart from (x, null)."""
    return xxhash64(*map(isnull, columns), *(value.cast("string") for value in columns))


def _integer_divide(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))
