"""Tests for mart metrics and file layout, and the end-to-end build and refresh jobs."""

from collections import Counter
from datetime import date
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from firstrung.plans.audits.landing import rejection_preview
from firstrung.plans.dashboard.tiles import stored_tiles
from firstrung.plans.employers.comparisons import competition_by_company_size
from firstrung.plans.warehouse.build import annual_refresh, build_warehouse
from firstrung.plans.warehouse.marts import (
    MARTS,
    mart_entry_competition,
    mart_ghost_postings,
    mart_seniority_trends,
)
from firstrung.session import overridden
from firstrung.sinks.warehouse import Warehouse
from firstrung.sources.tables import SchemaMismatchError, read_title_rule
from tests.faults import stopped_at
from tests.results import (
    LARGE_DATA_SETTINGS,
    assert_same_result,
    run_reference_sql,
    collect_sorted_rows,
)
from tests.tables import to_epoch_millis, make_posting, write_tables


def test_marts_match_hand_computed_results(spark, source):
    source_dir = source(
        postings=[
            make_posting(applies=49.5, remote_allowed=1.0),
            make_posting(applies=49.4, expiry=None),
            make_posting(applies=2.0, expiry=to_epoch_millis("2024-03-02")),
            make_posting(applies=60.0, formatted_experience_level=""),
            make_posting(applies=None, formatted_experience_level="Director"),
            make_posting(applies=99.0, formatted_experience_level=None),
            make_posting(applies=99.0, title="Sales Software Engineer"),
            make_posting(applies=99.0, company_name="Only Once"),
        ]
    )
    assert collect_sorted_rows(mart_ghost_postings(spark, source_dir)) == [
        ("Acme", 4, 2, 50.0, 40.3, 20.3)
    ]
    assert collect_sorted_rows(mart_entry_competition(spark, source_dir)) == [
        ("Acme", 3, 33.7, 15.5, 1, 2, 33.3)
    ]
    trends_df = mart_seniority_trends(spark, source_dir)
    assert collect_sorted_rows(
        trends_df, "posted_date", "seniority_category", "job_count", "pct_of_total"
    ) == [
        (date(2024, 3, 1), "Entry Level", 4, 80.0),
        (date(2024, 3, 1), "Senior Level", 1, 20.0),
    ]


def test_trends_mart_writes_one_sorted_file_per_date_and_drops_stale_partitions(
    spark, source, warehouse_dir
):
    stale_postings = [make_posting(original_listed_time=to_epoch_millis("2023-12-24"))]
    levels = ["Director", "Entry level", "Mid-Senior level"]
    for postings in (
        stale_postings,
        [make_posting(formatted_experience_level=level) for level in levels],
    ):
        mart_seniority_trends(spark, source(postings=postings), warehouse_dir)

    (part_file,) = Path(Warehouse(warehouse_dir).mart("seniority_trends")).rglob(
        "part-*"
    )
    assert part_file.parent.name == "posted_date=2024-03-01"
    seniorities = pq.read_table(part_file)["seniority_category"].to_pylist()
    assert seniorities == ["Entry Level", "Mid Level", "Senior Level"]


def test_company_marts_are_range_partitioned_and_sorted_by_name(
    spark, sample_dir, warehouse_dir
):
    with overridden(spark, LARGE_DATA_SETTINGS):
        mart_ghost_postings(spark, sample_dir, warehouse_dir)
    part_files = Path(Warehouse(warehouse_dir).mart("ghost_postings")).glob("part-*")
    names_per_file = sorted(
        pq.read_table(path)["company_name"].drop_null().to_pylist()
        for path in part_files
    )
    assert len(names_per_file) > 1
    assert all(names == sorted(names) for names in names_per_file)
    assert all(
        previous[-1] < current[0] for previous, current in pairwise(names_per_file)
    )


def test_build_publishes_views_and_populates_dashboard_tiles(
    spark, awkward_dir, warehouse_dir
):
    report_df = build_warehouse(spark, awkward_dir, warehouse_dir)
    for (model,) in collect_sorted_rows(report_df, "model"):
        assert_same_result(spark.table(model), run_reference_sql(model, awkward_dir))

    tiles = stored_tiles(spark, warehouse_dir)
    del tiles["date_range_summary"]
    for name, tile_df in tiles.items():
        assert_same_result(tile_df, run_reference_sql(f"tile_{name}", awkward_dir))
    march_tiles = stored_tiles(
        spark, warehouse_dir, date(2024, 3, 1), date(2024, 3, 31)
    )
    expected = run_reference_sql("trends_date_range", awkward_dir)
    assert_same_result(march_tiles["date_range_summary"], expected)


def test_build_fails_without_writing_marts_when_raw_column_is_missing(
    spark, source, warehouse_dir
):
    source_dir = source()
    pq.write_table(
        pa.table({"job_id": [1]}), f"{source_dir}/postings.parquet/part-0.parquet"
    )
    with pytest.raises(SchemaMismatchError, match="title"):
        build_warehouse(spark, source_dir, warehouse_dir)
    assert not Path(warehouse_dir, "marts").exists()


@pytest.fixture(scope="module")
def refreshed_rows(awkward_dir, tmp_path_factory):
    """Return the union of all mart rows computed by the reference SQL on the edge-case dataset."""
    ingested_postings = run_reference_sql("ingest_postings", awkward_dir).to_pylist()
    raw_dir = write_tables(
        tmp_path_factory.mktemp("loaded"), postings=ingested_postings
    )
    expected_rows = []
    for mart in MARTS:
        columns = [
            "posted_date",
            "seniority_category",
            "company_name",
            mart.count_column,
        ]
        columns += [mart.pct_column, "avg_applicants", "avg_days_listed"]
        mart_rows = run_reference_sql(f"mart_{mart.name}", raw_dir).to_pylist()
        assert mart_rows
        expected_rows += [(mart.name, *map(row.get, columns)) for row in mart_rows]
    return sorted(expected_rows, key=repr)


def test_refresh_fully_overwrites_previous_run(
    spark, sample_dir, awkward_dir, warehouse_dir, refreshed_rows
):
    annual_refresh(spark, sample_dir, warehouse_dir)
    refreshed_df = annual_refresh(spark, awkward_dir, warehouse_dir)
    assert sorted(collect_sorted_rows(refreshed_df), key=repr) == refreshed_rows


def test_refresh_loads_companies_and_quarantine_matches_rejection_preview(
    spark, awkward_dir, warehouse_dir
):
    annual_refresh(spark, awkward_dir, warehouse_dir)
    assert collect_sorted_rows(
        competition_by_company_size(spark, Warehouse(warehouse_dir).raw_dir)
    )

    paths = sorted(Path(warehouse_dir, "quarantine").iterdir())
    quarantine_tables = [
        collect_sorted_rows(spark.read.parquet(str(path)), "file_name", "reason")
        for path in paths
    ]
    assert len(quarantine_tables) == 4 and all(quarantine_tables)
    counts = sorted(
        (*key, count) for key, count in Counter(sum(quarantine_tables, [])).items()
    )
    assert (
        collect_sorted_rows(
            rejection_preview(spark, awkward_dir), "file_name", "reason", "records"
        )
        == counts
    )


def test_refresh_recovers_from_failure_at_each_stage(
    spark, awkward_dir, warehouse_dir, refreshed_rows
):
    warehouse = Warehouse(warehouse_dir)
    with stopped_at(warehouse.raw("postings")):
        annual_refresh(spark, awkward_dir, warehouse_dir)
    assert not Path(warehouse.raw("job_skills")).exists()
    assert Path(warehouse.raw("survey_responses")).exists()

    for table_path in (warehouse.raw("job_skills"), warehouse.mart("ghost_postings")):
        with stopped_at(table_path, after_writing=True):
            annual_refresh(spark, awkward_dir, warehouse_dir)
    refreshed_df = annual_refresh(spark, awkward_dir, warehouse_dir)
    assert sorted(collect_sorted_rows(refreshed_df), key=repr) == refreshed_rows


def test_refresh_preserves_title_rule_when_source_is_warehouse_raw_dir(
    spark, warehouse_dir
):
    lake_dir = write_tables(Path(Warehouse(warehouse_dir).raw_dir))
    original_rule = read_title_rule(spark, lake_dir)
    assert collect_sorted_rows(annual_refresh(spark, lake_dir, warehouse_dir)) == []
    assert read_title_rule(spark, lake_dir) == original_rule
