"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

Nothing is kept only on an executor, so losing one never costs more than its running tasks.
"""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from firstrung.session import overridden
from firstrung.sinks import files
from firstrung.sinks.tables import replace_table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_FREE_SHUFFLES_AT_ONCE = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the session's shared scratch directory.

    It must be configured except in local mode, which falls back to a temporary directory that is
    deleted when the process exits.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        scratch_dir = tempfile.mkdtemp(prefix="firstrung-")
        atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the scratch directory so later steps do not recompute it."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def working_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Yield a new directory under `parent` (default: the scratch directory), deleted on exit."""
    path = f"{parent or get_scratch_dir(spark)}/work-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes a long job's intermediate results, deleted on exit.

    A step's shuffle files are not needed once its result is written, so they are removed eagerly.
    """
    with working_folder(spark) as temp_dir, overridden(spark, _FREE_SHUFFLES_AT_ONCE):
        yield lambda df: replace_table(df, f"{temp_dir}/{uuid.uuid4().hex}")
