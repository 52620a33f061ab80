"""Load the yearly survey files, whose columns and column order differ from year to year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, regexp_extract

from firstrung.functions.csv_cells import parse_cell, has_line_break, is_invalid_number
from firstrung.plans.ingest.headers import (
    align_cells_to_header,
    get_cell,
    misalignment_reason,
)
from firstrung.plans.ingest.records import (
    ACCEPTED,
    REJECTED,
    SKIPPED,
    is_header,
    report_incomplete_download,
    staged,
    with_outcome,
)
from firstrung.sinks.tables import read_stored_table, replace_table
from firstrung.sinks.warehouse import Warehouse
from firstrung.sources.schemas import SURVEY_RESPONSES, get_column_types
from firstrung.sources.tables import read_table

TABLE = "survey_responses"
EXPECTED_YEARS = (2022, 2023, 2024)

# Maps each raw table column to its sanitized CSV header name.
HEADER_BY_COLUMN = {
    "response_id": "ResponseId",
    "country": "Country",
    "years_code_pro": "YearsCodePro",
    "main_branch": "MainBranch",
    "language_have_worked_with": "LanguageHaveWorkedWith",
    "webframe_have_worked_with": "WebframeHaveWorkedWith",
    "ai_select": "AISelect",
    "ai_sent": "AISent",
    "ai_tool_currently_using": "AIToolCurrently_Using",
}

_FILE_NAME_PATTERN = r"(?s)\Asurvey_([0-9]{4}).*\.csv\z"


def ingest_survey(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load all survey years into one raw table, aligning their columns by header name.

    Quarantines rejected records and writes per-year record counts to a report. A missing year is
    logged or, if `strict`, fails the load before the previous load is overwritten.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    parsed = parse_survey(read_survey_records(spark, source_dir))
    rows = with_outcome(parsed, HEADER_BY_COLUMN, kept=["survey_year"])
    tables = {ACCEPTED: warehouse.raw(TABLE), REJECTED: warehouse.quarantine(TABLE)}
    with staged(rows, warehouse, tables) as outcomes:
        _check_missing_years(outcomes, warehouse, strict)
    output = rows.select("record_id", "survey_year", *HEADER_BY_COLUMN)
    return read_stored_table(spark, tables[ACCEPTED], output.schema)


def read_survey_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read records from survey_YYYY*.csv files, extracting `survey_year` from the file name."""
    records = read_table(spark, source_dir, "survey_csv")
    year = regexp_extract("file_name", _FILE_NAME_PATTERN, 1).try_cast("int")
    return records.filter(col("file_name").rlike(_FILE_NAME_PATTERN)).withColumn(
        "survey_year", year
    )


def parse_survey(records: DataFrame) -> DataFrame:
    """Parse records into typed survey columns and a rejection `reason`."""
    types = get_column_types(SURVEY_RESPONSES)
    values = {
        name: parse_cell(get_cell(name), types[name]) for name in HEADER_BY_COLUMN
    }
    reason = (
        misalignment_reason()
        .when(has_line_break("record_text"), "line_break")
        .when(is_invalid_number(get_cell("response_id"), "bigint"), "bad_response_id")
    )
    return align_cells_to_header(records, HEADER_BY_COLUMN).withColumns(
        {**values, "reason": reason}
    )


def _check_missing_years(
    outcomes: DataFrame, warehouse: Warehouse, strict: bool
) -> None:
    counts_by_year = outcomes.groupBy("survey_year").agg(
        count_if(is_header()).alias("headers"),
        count_if(col("outcome") != SKIPPED).alias("data_records"),
    )
    report = replace_table(counts_by_year, warehouse.report("survey_years"))
    landed_years = report.filter(
        col("survey_year").isin(*EXPECTED_YEARS) & (col("data_records") > 0)
    )
    missing_years = set(EXPECTED_YEARS) - {
        row.survey_year for row in landed_years.take(len(EXPECTED_YEARS))
    }
    if missing_years:
        report_incomplete_download(
            f"no survey responses have landed for {sorted(missing_years)}", strict
        )
