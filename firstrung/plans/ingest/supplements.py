"""Load the skills, industries and companies files that come with a postings download."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, when

from firstrung.functions.csv_cells import parse_cell, has_line_break, is_invalid_number
from firstrung.plans.ingest.records import (
    REJECTED,
    SKIPPED,
    report_incomplete_download,
    staged,
    with_cells,
    with_outcome,
)
from firstrung.sinks.tables import write_table
from firstrung.sinks.warehouse import Warehouse
from firstrung.sources.tables import read_table

SKILLS_TABLE = "job_skills"
INDUSTRIES_TABLE = "job_industries"
_COLUMNS = ("job_id", "skill_abr", "industry_id")


def ingest_supplements(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the skills and industries files and return each record with its load status.

    The companies files are stored unparsed alongside the two raw tables. A record's status is
    'loaded' or its rejection reason. A download with no skills or industries records is logged or,
    if `strict`, fails the load before the previous load is overwritten.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    records = read_table(spark, source_dir, "supplement_csv")
    dataset = when(_is_from_dataset(SKILLS_TABLE), SKILLS_TABLE).otherwise(
        INDUSTRIES_TABLE
    )
    rows = with_outcome(parse_supplements(records), _COLUMNS, accepted_as=dataset)
    tables = {name: warehouse.raw(name) for name in (SKILLS_TABLE, INDUSTRIES_TABLE)}
    tables[REJECTED] = warehouse.quarantine("supplements")
    with staged(rows, warehouse, tables) as outcomes:
        if outcomes.filter(col("outcome") != SKIPPED).isEmpty():
            report_incomplete_download("no skills or industries have landed", strict)
    write_table(
        records.filter(_is_from_dataset("companies")), warehouse.raw("companies_csv")
    )

    stored = spark.read.schema(rows.schema).parquet(*tables.values())
    status = coalesce("reason", lit("loaded"))
    return stored.select(
        "record_id", dataset.alias("dataset"), status.alias("status"), *_COLUMNS
    )


def parse_supplements(records: DataFrame) -> DataFrame:
    """Parse skills and industries records into typed columns and a rejection `reason`.

    These files contain codes, not free text, so a line break or missing cell indicates corruption.
    """
    job_id = get("cells", 0)
    code = get("cells", 1)
    has_invalid_id = is_invalid_number(job_id, "bigint") | (
        _is_from_dataset(INDUSTRIES_TABLE) & is_invalid_number(code, "bigint")
    )
    reason = (
        when(col("cells").isNull() | has_line_break("record_text"), "malformed")
        .when(code.isNull(), "short")
        .when(has_invalid_id, "bad_number")
    )
    values = {
        "job_id": parse_cell(job_id, "bigint"),
        "skill_abr": when(_is_from_dataset(SKILLS_TABLE), parse_cell(code, "string")),
        "industry_id": when(
            _is_from_dataset(INDUSTRIES_TABLE), parse_cell(code, "bigint")
        ),
    }
    supplements = records.filter(
        _is_from_dataset(SKILLS_TABLE) | _is_from_dataset(INDUSTRIES_TABLE)
    )
    return (
        with_cells(supplements).withColumns({**values, "reason": reason}).drop("cells")
    )


def _is_from_dataset(dataset: str) -> Column:
    return col("file_name").startswith(dataset)
