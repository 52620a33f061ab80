"""A live warehouse tolerates incomplete downloads, and its views reflect the latest load."""

import shutil
from pathlib import Path

from firstrung.plans.warehouse.guarded import refresh_what_landed
from firstrung.plans.warehouse.views import read_view, stored_views
from firstrung.sinks.warehouse import Warehouse
from tests.results import collect_sorted_rows
from tests.tables import to_epoch_millis, make_posting, make_csv_records, make_response

LISTED_MILLIS = to_epoch_millis("2024-03-01")
DOWNLOAD_FILES = {
    "postings_csv": {
        "postings.csv": f"1,1,Acme,Data Engineer,Director,,,,,,,{LISTED_MILLIS}"
    },
    "supplement_csv": {
        "job_skills.csv": "1,IT",
        "job_industries.csv": "1,4",
        "companies.csv": "1",
    },
    "survey_csv": {f"survey_{year}.csv": "1" for year in (2022, 2023, 2024)},
}
MARTS = {"mart_seniority_trends", "mart_ghost_postings", "mart_entry_competition"}


def make_download(*empty_files: str) -> dict[str, list[dict]]:
    """Build a synthetic download with one data record per file, except those in `empty_files`."""
    return {
        table: make_csv_records(
            {
                name: ["header", "" if name in empty_files else files[name]]
                for name in files
            }
        )
        for table, files in DOWNLOAD_FILES.items()
    }


def test_refresh_skips_only_loads_with_missing_datasets(
    spark, source, warehouse_dir, caplog
):
    def refresh_without(*file_names: str) -> set[str]:
        report_df = refresh_what_landed(
            spark, source(**make_download(*file_names)), warehouse_dir
        )
        return {
            name
            for name, is_replaced, _ in collect_sorted_rows(report_df)
            if is_replaced
        }

    def list_stored_files() -> set[Path]:
        return {
            path
            for layer in ("raw", "marts")
            for path in Path(warehouse_dir, layer).rglob("*")
        }

    assert refresh_without("companies.csv") == {"postings", "survey_responses", *MARTS}
    supplements = {"job_skills", "job_industries"}
    assert refresh_without("survey_2023.csv") == {"postings", *supplements, *MARTS}

    files_before = list_stored_files()
    assert refresh_without("postings.csv", "survey_2022.csv") == set()
    assert list_stored_files() == files_before
    assert "survey_2022 has not landed, so the survey load is stopped" in caplog.text
    assert collect_sorted_rows(
        spark.read.parquet(Warehouse(warehouse_dir).report("missing_datasets"))
    ) == [
        ("postings", "postings"),
        ("postings", "supplements"),
        ("survey_2022", "survey"),
    ]


def test_views_reflect_reload_and_resolve_after_warehouse_move(
    spark, source, warehouse_dir
):
    source_dir = source(
        postings=[
            make_posting(),
            make_posting(title="Nurse"),
            make_posting(original_listed_time=None),
        ],
        job_skills=[{"job_id": 1, "skill_abr": "IT"}] * 2,
        survey_responses=[
            make_response(1),
            make_response(2, main_branch="I am learning to code"),
        ],
        **make_download(),
    )
    assert collect_sorted_rows(stored_views(spark, source_dir, warehouse_dir)) == [
        ("published", "jobs_unified", 2, 1, 4),
        ("published", "stage_job_skills", 2, None, None),
        ("published", "stage_postings", 3, 2, None),
        ("published", "stage_survey", 1, None, None),
        ("reloaded", "jobs_unified", 1, 1, 2),
        ("reloaded", "stage_job_skills", 2, None, None),
        ("reloaded", "stage_postings", 1, 1, None),
        ("reloaded", "stage_survey", 1, None, None),
    ]
    moved_dir = shutil.move(warehouse_dir, f"{warehouse_dir}-moved")
    unified_df = read_view(spark.newSession(), moved_dir, "jobs_unified")
    assert collect_sorted_rows(unified_df, "job_title", "skill_count") == [
        ("Data Engineer", 2)
    ]
