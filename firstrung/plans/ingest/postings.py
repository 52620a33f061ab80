"""Load the postings files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    get,
    greatest,
    lit,
    regexp_extract,
    unix_millis,
    when,
)

from firstrung.functions.csv_cells import (
    parse_cell,
    is_invalid_number,
    passes_fast_validation,
)
from firstrung.plans.ingest.records import (
    ACCEPTED,
    REJECTED,
    SKIPPED,
    select_accepted,
    select_rejected,
    report_incomplete_download,
    staged,
    with_cells,
    with_outcome,
)
from firstrung.sinks.tables import read_stored_table, replace_table, write_table
from firstrung.sinks.warehouse import Warehouse
from firstrung.sources.schemas import POSTING_NUMERIC_COLUMNS, POSTING_TYPES, POSTINGS
from firstrung.sources.tables import read_table

# Name of the report listing the lake files read by the last full load.
LOADED_LAKE_FILES = "postings_lake_files"


def ingest_postings(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the landed postings files into the flat raw table, replacing the previous load.

    Quarantines rejected records and writes per-file record counts to a report. Missing and empty
    files are logged. If `strict`, a missing file or a download without any data fails the load
    before the previous load is overwritten.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    records = read_table(spark, source_dir, "postings_csv")
    rows = with_outcome(parse_postings(records), POSTINGS.names)
    tables = {
        ACCEPTED: warehouse.raw("postings"),
        REJECTED: warehouse.quarantine("postings"),
    }
    with staged(rows, warehouse, tables) as outcomes:
        _check_empty_files(outcomes, warehouse, strict)
    write_table(
        records.select(lake_file_metadata()).distinct(),
        warehouse.report(LOADED_LAKE_FILES),
    )
    return read_stored_table(
        spark, tables[ACCEPTED], rows.select("record_id", *POSTINGS.names).schema
    )


def lake_file_metadata() -> Column:
    """Return the name, size and modification time of a record's lake file as a single string."""
    modified_ms = unix_millis("_metadata.file_modification_time")
    fingerprint = concat_ws(
        " ", "_metadata.file_name", "_metadata.file_size", modified_ms
    )
    return fingerprint.alias("lake_file")


def select_accepted_postings(records: DataFrame) -> DataFrame:
    """Parse landed records and return the valid postings with their record id and file name."""
    return select_accepted(parse_postings(records), POSTINGS.names)


def select_rejected_postings(records: DataFrame) -> DataFrame:
    """Return the landed records that fail validation, with their rejection reason."""
    reject_candidates = records.filter(
        ~passes_fast_validation("record_text", POSTING_TYPES.values())
    )
    return select_rejected(parse_postings(reject_candidates))


def parse_postings(records: DataFrame) -> DataFrame:
    """Parse records into typed posting columns and a rejection `reason`.

    Cells map to columns by position. Short records are padded with nulls and extra cells are
    ignored. Records are rejected only for malformed quoting or an invalid number format.
    """
    cells = {name: get("cells", index) for index, name in enumerate(POSTINGS.names)}
    reason = when(col("cells").isNull(), "broken_quoting")
    for name in POSTING_NUMERIC_COLUMNS:
        reason = reason.when(
            is_invalid_number(cells[name], POSTING_TYPES[name]), f"bad_{name}"
        )
    values = {
        name: parse_cell(cells[name], dtype) for name, dtype in POSTING_TYPES.items()
    }
    return with_cells(records).withColumns({**values, "reason": reason}).drop("cells")


def _check_empty_files(outcomes: DataFrame, warehouse: Warehouse, strict: bool) -> None:
    counts_by_file = outcomes.groupBy("file_name").agg(
        count_if(col("outcome") != SKIPPED).alias("data_records"),
        count_if(col("outcome") == SKIPPED).alias("skipped_records"),
    )
    report_path = warehouse.report("postings_files")
    report = replace_table(counts_by_file, report_path)

    file_no = regexp_extract("file_name", r"_([0-9]+)\.csv\z", 1).try_cast("bigint")
    num_files, num_empty, num_missing = report.agg(
        count("*"),
        count_if(col("data_records") == 0),
        greatest(F.max(file_no) - F.min(file_no) - count(file_no) + 1, lit(0)),
    ).first()
    if not num_files:
        report_incomplete_download("no postings file has landed", strict)
    if num_missing:
        report_incomplete_download(
            f"{num_missing} numbered postings files did not land; see {report_path}",
            strict,
        )
    if num_empty:
        message = (
            f"{num_empty} of {num_files} postings files hold no data; see {report_path}"
        )
        report_incomplete_download(message, strict and num_empty == num_files)
