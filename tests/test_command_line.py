"""End-to-end CLI tests, from a synthetic download to the dashboard."""

from datetime import date

import pytest

from firstrung.__main__ import COMMANDS, main
from firstrung.plans.ingest.records import IncompleteDownloadError
from tests.results import collect_sorted_rows
from tests.tables import to_epoch_millis, write_tables

LISTED_MILLIS = to_epoch_millis("2024-03-01")
DOWNLOAD_FILES = {
    "postings.csv": (
        "header\r\n"
        f'1,1,Acme,Vue Developer,Entry level,,,,70.0,,"Two\r\nlines",{LISTED_MILLIS},\r\n'
        f"2,1,Acme,DevOps Engineer,,,,,10.0,,,{LISTED_MILLIS},\r\n"
        f"3,1,Acme,DevOps Manager,Director,,,,10.0,,,{LISTED_MILLIS},\r\n"
    ),
    "jobs/job_skills.csv": "job_id,skill_abr\n1,IT\n",
    **{f"survey_{year}.csv": "ResponseId\n1\n" for year in (2022, 2023, 2024)},
}


def test_csv_to_dashboard_end_to_end(spark, tmp_path):
    for name, text in DOWNLOAD_FILES.items():
        (tmp_path / "download" / name).parent.mkdir(exist_ok=True)
        (tmp_path / "download" / name).write_bytes(text.encode())
    download_dir, lake_dir, warehouse_dir, output_dir = (
        f"{tmp_path}/{name}" for name in ("download", "l", "w", "o")
    )

    main(["land_files", download_dir, lake_dir])
    main(["annual_refresh", lake_dir, "--warehouse-dir", warehouse_dir])
    with pytest.raises(IncompleteDownloadError):
        main(
            [
                "annual_refresh",
                write_tables(tmp_path / "empty"),
                "--warehouse-dir",
                warehouse_dir,
            ]
        )
    main(
        [
            "stored_tiles",
            warehouse_dir,
            "--first-date",
            "2024-03-01",
            "--output-dir",
            output_dir,
        ]
    )
    main(
        [
            "source_freshness",
            f"{warehouse_dir}/raw",
            "--as-of",
            "2025-04-06",
            "--output-dir",
            output_dir,
        ]
    )
    sql = "SELECT sum(skill_count) FROM jobs_unified JOIN mart_ghost_postings USING (company_name)"
    spark.catalog.dropTempView("jobs_unified")
    spark.catalog.dropTempView("mart_ghost_postings")
    main(["query_warehouse", warehouse_dir, sql, "--output-dir", output_dir])

    def read_output(name):
        return spark.read.parquet(f"{output_dir}/{name}.parquet")

    assert collect_sorted_rows(read_output("top_ghost_companies")) == [
        (1, "Acme", 2, 1, 50.0)
    ]
    assert collect_sorted_rows(read_output("daily_by_seniority")) == [
        (date(2024, 3, 1), 1, 0, 0, 1, 0.0)
    ]
    assert (401, "warn") in collect_sorted_rows(
        read_output("source_freshness"), "age_days", "status"
    )
    assert collect_sorted_rows(read_output("query_warehouse")) == [(1,)]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(COMMANDS) <= set(capsys.readouterr().out.split())
