"""Block nested-loop self-join of lines of similar length, storing each line on disk only once.

Lines are sorted by length and split into blocks (*slabs*), each stored as one row. Each slab must
be compared with a fixed fraction of the others, so a shuffle that replicated it for every pair
would grow quadratically with the corpus. A Cartesian join rereads it instead and writes nothing.
Adjacent slabs share a partition directory (a *stripe*), and only stripes with compatible length
ranges are joined.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from firstrung.llm.tasks import configure_worker_import_path
from firstrung.operators.joins import size_aware_join
from firstrung.operators.ranking import running_total, total_over
from firstrung.session import overridden
from firstrung.sinks.scratch import materialize, working_folder, workspace
from firstrung.sinks.tables import create_empty_df, read_stored_table

SLAB_LINES = 2**15
# Each line uses one slot in its slab, or proportionally more if it exceeds this length.
_CHARACTERS_PER_SLOT = 256
_MAX_STRIPES, _MIN_STRIPE_SLABS = 32, 4
# Number of slabs each task streams against its buffered partition.
_SLABS_PER_TASK = 4
# Limits how many stripes have their lines in shuffle files at once.
_STRIPES_PER_WRITE = 4
_SLAB_SCHEMA = (
    "stripe bigint, slab bigint, shortest bigint, longest bigint, lines binary"
)
_SINGLE_ROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}


def compare_slabs(
    lines: DataFrame,
    compare: Callable[[pa.Table, int], Iterator[pa.RecordBatch]],
    schema: str,
    min_ratio: float,
    lines_per_slab: int = SLAB_LINES,
    prepare: Callable[[pa.Table], pa.Table] = lambda slab: slab,
) -> DataFrame:
    """Return the output of `compare` for each slab and each pair with lengths within `min_ratio`.

    `lines` must be materialized, with a unique `line` column and a `length` column. `compare`
    receives the concatenated slabs, each sorted by length and with all columns, plus the row count
    of the first slab. `prepare` runs once per slab before any comparison and may add columns.
    """

    def compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(*batch.columns):
                slabs = [_deserialize_slab(slab) for slab in pair if slab.is_valid]
                yield from compare(pa.concat_tables(slabs), len(slabs[0]))

    spark = lines.sparkSession
    configure_worker_import_path(spark)
    assigned_lines, stripes = _assign_slabs(lines, lines_per_slab)
    if not stripes:
        return create_empty_df(spark, StructType.fromDDL(schema))
    with workspace(spark) as store, working_folder(spark) as slab_dir:
        for start in range(0, len(stripes), _STRIPES_PER_WRITE):
            writer = _build_slab_rows(
                assigned_lines, stripes[start : start + _STRIPES_PER_WRITE], prepare
            ).write
            writer.option("maxRecordsPerFile", 1).parquet(
                slab_dir, "append", "stripe", "none"
            )
        slabs = read_stored_table(spark, slab_dir, StructType.fromDDL(_SLAB_SCHEMA))
        with overridden(spark, _SINGLE_ROW_BATCH_CONF):
            results = store(
                _build_slab_pairs(slabs, stripes, min_ratio).mapInArrow(
                    compare_pairs, schema
                )
            )
        return materialize(results)


def _assign_slabs(lines: DataFrame, lines_per_slab: int) -> tuple[DataFrame, list[Row]]:
    """Return the lines with `slab` and `stripe` added, and per-stripe stats in stripe order."""
    line_size = greatest("length", lit(_CHARACTERS_PER_SLOT))
    line_count = col("tied")

    def offset_to_slab(position: Column) -> Column:
        return call_function(
            "div", position, lit(lines_per_slab * _CHARACTERS_PER_SLOT)
        )

    def rank_to_slab(rank: Column) -> Column:
        return offset_to_slab(col("below") + rank * line_size)

    start_offset = (
        running_total(line_count * line_size, "length") - line_count * line_size
    )
    histogram = lines.groupBy("length").agg(count("*").alias("tied"))
    length_stats = materialize(
        histogram.withColumns(
            {
                "below": start_offset,
                "slabs": offset_to_slab(total_over(line_count * line_size)) + 1,
            }
        )
    )
    slabs_per_stripe = greatest(
        ceil(col("slabs") / _MAX_STRIPES), lit(_MIN_STRIPE_SLABS)
    )
    stripe = call_function("div", col("slab"), slabs_per_stripe).alias("stripe")
    assigned_lines = (
        size_aware_join(lines, length_stats, "length", "inner")
        .withColumn("slab", rank_to_slab(pmod(xxhash64("line"), line_count)))
        .select(stripe, "slab", *lines.columns)
    )
    stripes = (
        length_stats.withColumn(
            "slab",
            explode(sequence(rank_to_slab(lit(0)), rank_to_slab(line_count - 1))),
        )
        .groupBy(stripe)
        .agg(F.min("length"), F.max("length"), F.max("slab") - F.min("slab") + 1)
        .toDF("number", "shortest", "longest", "slabs")
    )
    return assigned_lines, sorted(stripes.collect())


def _build_slab_rows(
    assigned_lines: DataFrame,
    stripes: Sequence[Row],
    prepare: Callable[[pa.Table], pa.Table],
) -> DataFrame:
    """Build one serialized row per slab for a contiguous range of stripes."""

    def serialize_group(key: tuple[pa.Scalar, ...], slab: pa.Table) -> pa.Table:
        return _serialize_slab(
            key, prepare(slab.drop_columns(["stripe", "slab"]).sort_by("length"))
        )

    first, last = stripes[0], stripes[-1]
    # The stripe filter implies the length filter, but only the latter is pushed down to the scan.
    return (
        assigned_lines.filter(col("length").between(first.shortest, last.longest))
        .filter(col("stripe").between(first.number, last.number))
        .repartition(sum(stripe.slabs for stripe in stripes), "slab")
        .groupBy("stripe", "slab")
        .applyInArrow(serialize_group, _SLAB_SCHEMA)
    )


def _serialize_slab(key: tuple[pa.Scalar, ...], lines: pa.Table) -> pa.Table:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, lines.schema, options=options) as stream:
        stream.write_table(lines)
    values = (
        *key,
        lines["length"][0].as_py(),
        lines["length"][-1].as_py(),
        bytes(sink.getvalue()),
    )
    names = ["stripe", "slab", "shortest", "longest", "lines"]
    return pa.table([[value] for value in values], names)


def _deserialize_slab(slab: pa.BinaryScalar) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(slab.as_buffer(), options=options).read_all()


def _build_slab_pairs(
    slabs: DataFrame, stripes: Sequence[Row], min_ratio: float
) -> DataFrame:
    """Pair each slab with later slabs of compatible length, and with null for self-comparison."""
    is_later = col("other.slab") > col("own.slab")
    join_condition = (col("other.slab") >= col("own.slab")) & (
        floor(min_ratio * col("other.shortest")) <= col("own.longest")
    )

    def join_stripe(stripe: Row) -> DataFrame:
        candidates = [
            s for s in stripes if math.floor(min_ratio * s.shortest) <= stripe.longest
        ]
        max_stripe = max(s.number for s in [stripe, *candidates])
        num_partitions = math.ceil(stripe.slabs / _SLABS_PER_TASK)
        left = (
            slabs.filter(col("stripe") == stripe.number)
            .coalesce(num_partitions)
            .alias("own")
        )
        right = slabs.filter(col("stripe").between(stripe.number, max_stripe)).alias(
            "other"
        )
        return left.join(right.hint("shuffle_replicate_nl"), join_condition).select(
            "own.lines", when(is_later, col("other.lines")).alias("later_lines")
        )

    return reduce(lambda acc, df: acc.union(df), map(join_stripe, stripes))
