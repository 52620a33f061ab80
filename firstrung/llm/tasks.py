"""Helpers for processing Arrow batches in Spark's Python workers."""

import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import firstrung

# Size at which `map_rows` flushes a batch. Each row counts as 1 KiB plus its strings and binaries.
_BATCH_BYTES = 8 * 2**20
_ROW_BYTES = 2**10


def configure_worker_import_path(spark: SparkSession) -> None:
    """Add this library's location on the driver to the Python workers' PYTHONPATH.

    This is sufficient for a checkout on a single machine or a shared mount. Otherwise, install the
    library on the executors or ship it with `--py-files`.
    """
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    import_root = str(Path(firstrung.__file__).parent.parent)
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys([*paths, import_root]))


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows in order through `func`, which yields rows matching `schema`."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for row in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            size += _ROW_BYTES + sum(
                len(v) for v in row.values() if isinstance(v, str | bytes)
            )
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    configure_worker_import_path(df.sparkSession)
    return df.mapInArrow(process_partition, spark_schema)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes_and_offsets(
    data: np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a binary array without copying `data`. The inverse of `to_bytes_and_offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_runs(values: pa.Array, run_boundaries: np.ndarray) -> pa.LargeBinaryArray:
    """Concatenate the values between each pair of consecutive indexes in `run_boundaries`."""
    data, offsets = to_bytes_and_offsets(values)
    return from_bytes_and_offsets(data, offsets[run_boundaries])


def iter_chunks(
    values: pa.Array, sizes: pa.Array, chunk_size: int
) -> Iterator[pa.Array]:
    """Yield consecutive slices whose `sizes` sum to about `chunk_size`, to bound task memory."""
    chunk_ids = np.cumsum(sizes.to_numpy(), dtype=np.int64) // chunk_size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    return (values[start:end] for start, end in pairwise([*starts, len(values)]))
