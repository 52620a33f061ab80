"""Load the raw companies table from a download's companies files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from firstrung.functions.csv_cells import parse_cell, is_invalid_number
from firstrung.operators.ranking import deduplicate_by_key
from firstrung.plans.ingest.headers import (
    align_cells_to_header,
    get_cell,
    misalignment_reason,
)
from firstrung.plans.ingest.records import ACCEPTED, REJECTED, staged, with_outcome
from firstrung.sinks.tables import replace_table
from firstrung.sinks.warehouse import Warehouse
from firstrung.sources.schemas import COMPANIES, get_column_types
from firstrung.sources.tables import read_table


def ingest_companies(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the companies files into the lookup table used to enrich postings with company size.

    Columns are matched by header name. Records are deduplicated by company id, keeping the most
    recently landed one, so that joins with postings do not fan out.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    parsed = parse_companies(read_table(spark, source_dir, "supplement_csv"))
    quarantine = {REJECTED: warehouse.quarantine("companies")}
    with staged(
        with_outcome(parsed, COMPANIES.names), warehouse, quarantine
    ) as outcomes:
        accepted = outcomes.filter(col("outcome") == ACCEPTED)
        accepted = accepted.select("record_id", "file_name", *COMPANIES.names)
        companies = deduplicate_by_key(accepted, ["company_id"], ["record_id"])
        stored = replace_table(companies, warehouse.raw("companies"))
    return stored.drop("file_name")


def parse_companies(records: DataFrame) -> DataFrame:
    """Parse records from the companies files into typed columns and a rejection `reason`."""
    records = records.filter(col("file_name").startswith("companies"))
    types = get_column_types(COMPANIES)
    values = {name: parse_cell(get_cell(name), dtype) for name, dtype in types.items()}
    has_invalid_id = values["company_id"].isNull() | is_invalid_number(
        get_cell("company_id"), "bigint"
    )
    reason = (
        misalignment_reason()
        .when(has_invalid_id, "bad_company_id")
        .when(is_invalid_number(get_cell("company_size"), "int"), "bad_company_size")
    )
    aligned = align_cells_to_header(records, {name: name for name in types})
    return aligned.withColumns({**values, "reason": reason})
