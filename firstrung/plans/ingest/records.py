"""Shared helpers for ingestion jobs.

Each job parses its records into typed columns and a rejection `reason`, which is null for accepted
data records. Rows are parsed independently, so files of any size can be processed in parallel.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from firstrung.functions.columns import with_column_once
from firstrung.functions.csv_cells import split_cells
from firstrung.operators.concurrency import run_concurrently
from firstrung.sinks.scratch import working_folder
from firstrung.sinks.tables import replace_by_files, replace_table
from firstrung.sinks.warehouse import Warehouse
from firstrung.sources.schemas import CSV_RECORDS

logger = logging.getLogger(__name__)

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"


class IncompleteDownloadError(RuntimeError):
    """Raised when expected input files are missing or contain no data."""


def is_header() -> Column:
    """Return whether a record is the first in its file."""
    return col("record_no") == 1


def is_data_record() -> Column:
    """Return whether a record contains data, meaning it is neither a header nor empty."""
    return ~is_header() & (col("record_text") != "")


def with_cells(records: DataFrame) -> DataFrame:
    """Add a `cells` array column, which is null for records with malformed quoting."""
    return with_column_once(records, "cells", split_cells("record_text"))


def select_accepted(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select accepted rows for a raw table, including record id and file name for lineage."""
    is_accepted = is_data_record() & col("reason").isNull()
    return parsed.filter(is_accepted).select("record_id", "file_name", *columns)


def select_rejected(parsed: DataFrame) -> DataFrame:
    """Select rejected records for quarantine, in raw form so they can be fixed and resubmitted."""
    is_rejected = is_data_record() & col("reason").isNotNull()
    return parsed.filter(is_rejected).select(*CSV_RECORDS.names, "reason")


def with_outcome(
    parsed: DataFrame,
    columns: Sequence[str],
    kept: Sequence[str] = (),
    accepted_as: Column | str = ACCEPTED,
) -> DataFrame:
    """Label each record with its `outcome`, using one schema for raw and quarantine tables.

    `columns` are populated only for accepted records, and `record_text` and `reason` only for
    rejected records. Columns listed in `kept` are passed through for all records.
    """
    is_accepted = is_data_record() & col("reason").isNull()
    is_rejected = is_data_record() & col("reason").isNotNull()
    outcome = (
        when(is_accepted, accepted_as).when(is_rejected, REJECTED).otherwise(SKIPPED)
    )
    return parsed.select(
        "record_id",
        "file_name",
        "record_no",
        *kept,
        *(when(is_accepted, col(name)).alias(name) for name in columns),
        *(
            when(is_rejected, col(name)).alias(name)
            for name in ("record_text", "reason")
        ),
        outcome.alias("outcome"),
    )


@contextmanager
def staged(
    rows: DataFrame, warehouse: Warehouse, tables: Mapping[str, str]
) -> Iterator[DataFrame]:
    """Write `rows` to a staging table partitioned by outcome and yield it for validation.

    Rows are parsed and written only once. Unless the `with` block raises, each table in `tables`,
    a mapping of outcome to path, is then replaced with the files of the matching partition.
    """
    spark = rows.sparkSession
    with working_folder(spark, warehouse.state("loads")) as staging_dir:
        yield replace_table(rows, staging_dir, "outcome")
        publish = partial(replace_by_files, spark, rows.drop("outcome").schema)
        tasks = (
            partial(publish, f"{staging_dir}/outcome={name}", tables[name])
            for name in tables
        )
        run_concurrently(spark, *tasks)


def report_incomplete_download(message: str, strict: bool) -> None:
    """Raise `IncompleteDownloadError` if `strict`; otherwise log a warning."""
    if strict:
        raise IncompleteDownloadError(message)
    logger.warning(message)
