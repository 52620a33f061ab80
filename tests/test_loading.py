"""Tests for ingestion side outputs. All records are synthetic, and some are deliberately malformed."""

import pytest
from pyspark.sql import DataFrameWriter

from firstrung.plans.audits.landing import rejection_preview
from firstrung.plans.ingest.companies import ingest_companies
from firstrung.plans.ingest.postings import ingest_postings
from firstrung.plans.ingest.records import IncompleteDownloadError
from firstrung.plans.ingest.supplements import ingest_supplements
from firstrung.plans.ingest.survey import ingest_survey
from firstrung.sinks.warehouse import Warehouse
from tests.results import get_query_plan, collect_sorted_rows
from tests.tables import make_csv_records

POSTINGS_FILES = {
    "postings_0.csv": [
        "header",
        '1,2,"Acme, Inc.",Data Engineer,,,1.0,,49.5,"","Say ""hi""\n\\",1709251200000.0,,extra',
        "2,2,Acme",
        "",
        '3,2,"Acme',
        "4,2,Acme,Nurse,,,,,many",
        "9223372036854775808,,,,,,,,,,,,",
    ],
    "postings_1.csv": ["header"],
}
SUPPLEMENT_FILES = {
    "job_skills_0.csv": ["header", "1,IT", "1,IT", ",", "1", '1,"I\nT"'],
    "job_industries_0.csv": ["header", "1,4,extra", "1,four"],
    "companies_0.csv": ["header", '2,"Acme'],
    "perks_0.csv": ["header", "1,tea"],
}
SURVEY_FILES = {
    "survey_2022.csv": ["ResponseId,Country", "1,North", "2", "x,North"],
    "survey_2023.csv": ["Country,AIToolCurrently Using,ResponseId", "NA,,1"],
    "survey_2023_more.csv": [None, "South,,2"],
}


def test_postings_are_loaded_rejected_or_skipped(spark, source, warehouse_dir):
    source_dir = source(postings_csv=make_csv_records(POSTINGS_FILES))
    warehouse = Warehouse(warehouse_dir)
    loaded_df = ingest_postings(spark, source_dir, warehouse_dir)

    columns = (
        "job_id",
        "company_name",
        "formatted_experience_level",
        "views",
        "description",
    )
    assert collect_sorted_rows(loaded_df, *columns) == [
        (1, "Acme, Inc.", "", None, 'Say "hi"\n\\'),
        (2, "Acme", None, None, None),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(warehouse.quarantine("postings")), "record_no", "reason"
    ) == [
        (5, "broken_quoting"),
        (6, "bad_applies"),
        (7, "bad_job_id"),
    ]
    report_df = spark.read.parquet(warehouse.report("postings_files"))
    assert collect_sorted_rows(report_df) == [
        ("postings_0.csv", 5, 2),
        ("postings_1.csv", 0, 1),
    ]


def test_reload_overwrites_table_and_quarantine(spark, source, warehouse_dir):
    ingest_postings(
        spark, source(postings_csv=make_csv_records(POSTINGS_FILES)), warehouse_dir
    )
    reload_dir = source(
        postings_csv=make_csv_records({"postings_0.csv": ["header", "8"]})
    )
    assert collect_sorted_rows(
        ingest_postings(spark, reload_dir, warehouse_dir), "job_id"
    ) == [(8,)]
    assert spark.read.parquet(Warehouse(warehouse_dir).quarantine("postings")).isEmpty()


def test_incomplete_download_is_logged_or_fails_in_strict_mode(
    spark, source, warehouse_dir, caplog
):
    ingest_postings(
        spark, source(postings_csv=make_csv_records(POSTINGS_FILES)), warehouse_dir
    )
    assert "1 of 2 postings files hold no data" in caplog.text

    with pytest.raises(IncompleteDownloadError, match="no postings file"):
        ingest_postings(spark, source(), warehouse_dir, strict=True)
    incomplete_download = make_csv_records(
        {"postings_0.csv": ["header", "8"], "postings_3.csv": ["header", "9"]}
    )
    with pytest.raises(IncompleteDownloadError, match="2 numbered postings files"):
        ingest_postings(
            spark, source(postings_csv=incomplete_download), warehouse_dir, strict=True
        )
    existing_df = spark.read.parquet(Warehouse(warehouse_dir).raw("postings"))
    assert collect_sorted_rows(existing_df, "job_id") == [(1,), (2,)]


def test_supplement_tables_contain_exactly_the_loaded_rows(
    spark, source, warehouse_dir
):
    source_dir = source(supplement_csv=make_csv_records(SUPPLEMENT_FILES))
    warehouse = Warehouse(warehouse_dir)
    for _ in range(2):
        ingest_supplements(spark, source_dir, warehouse_dir)

    def read_rows(path, *columns):
        return collect_sorted_rows(spark.read.parquet(path), *columns)

    skills = read_rows(warehouse.raw("job_skills"), "job_id", "skill_abr")
    assert skills == [(None, ""), (1, "IT"), (1, "IT")]
    assert read_rows(warehouse.raw("job_industries"), "job_id", "industry_id") == [
        (1, 4)
    ]
    assert read_rows(warehouse.raw("companies_csv"), "record_text") == [
        ('2,"Acme',),
        ("header",),
    ]
    reasons = read_rows(warehouse.quarantine("supplements"), "reason")
    assert reasons == [("bad_number",), ("malformed",), ("short",)]


def test_survey_load_maps_columns_by_header_and_reports_years(
    spark, source, warehouse_dir, caplog
):
    source_dir = source(survey_csv=make_csv_records(SURVEY_FILES))
    warehouse = Warehouse(warehouse_dir)
    loaded_df = ingest_survey(spark, source_dir, warehouse_dir)

    columns = ("survey_year", "response_id", "country", "ai_tool_currently_using")
    assert collect_sorted_rows(loaded_df, *columns) == [
        (2022, 1, "North", None),
        (2023, 1, "NA", ""),
    ]
    reasons = collect_sorted_rows(
        spark.read.parquet(warehouse.quarantine("survey_responses")), "reason"
    )
    assert reasons == [("bad_response_id",), ("no_usable_header",), ("short",)]
    report_df = spark.read.parquet(warehouse.report("survey_years"))
    assert collect_sorted_rows(report_df) == [(2022, 1, 3), (2023, 1, 2)]
    assert "no survey responses have landed for [2024]" in caplog.text


def test_rejection_preview_reports_records_that_would_be_quarantined(spark, source):
    source_dir = source(
        postings_csv=make_csv_records(POSTINGS_FILES),
        supplement_csv=make_csv_records(
            {"job_skills_0.csv": ["header", "1,IT", "2", "3"]}
        ),
        survey_csv=make_csv_records({"survey_2022.csv": ["ResponseId", "1", "x"]}),
    )
    assert collect_sorted_rows(rejection_preview(spark, source_dir)) == [
        ("postings_csv", "postings_0.csv", "bad_applies", 1, 6),
        ("postings_csv", "postings_0.csv", "bad_job_id", 1, 7),
        ("postings_csv", "postings_0.csv", "broken_quoting", 1, 5),
        ("supplement_csv", "job_skills_0.csv", "short", 2, 3),
        ("survey_csv", "survey_2022.csv", "bad_response_id", 1, 3),
    ]


@pytest.mark.parametrize(
    "load", [ingest_postings, ingest_supplements, ingest_survey, ingest_companies]
)
def test_load_parses_records_once(spark, awkward_dir, warehouse_dir, monkeypatch, load):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        plans.append(get_query_plan(writer._df))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    load(spark, awkward_dir, warehouse_dir)
    assert sum("split(record_text" in plan for plan in plans) == 1
