"""Fault injection that simulates a cluster failure in the middle of a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from fnmatch import fnmatch

import pytest
from pyspark.sql import DataFrameWriter

_FAULT_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(path_pattern: str, after_writing: bool = False) -> Iterator[None]:
    """Inject a failure into Parquet writes to matching paths and assert that the block raises."""
    original_write = DataFrameWriter.parquet

    def write_with_fault(writer: DataFrameWriter, path: str, **options) -> None:
        is_target = fnmatch(path, path_pattern)
        if after_writing or not is_target:
            original_write(writer, path, **options)
        if is_target:
            raise OSError(_FAULT_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_FAULT_MESSAGE
    ):
        patch.setattr(DataFrameWriter, "parquet", write_with_fault)
        yield
