"""Check that streaming results are independent of batch boundaries, input order and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from firstrung.jobs import JOBS
from firstrung.plans.ingest.postings import ingest_postings
from firstrung.plans.warehouse.staging import stage_postings
from firstrung.sinks import files
from firstrung.sinks.warehouse import Warehouse
from firstrung.streaming.ghost_alerts import stream_ghost_alerts
from firstrung.streaming.ghost_mart import GhostTables, stream_ghost_mart
from firstrung.streaming.ingest import stream_ingest_postings
from firstrung.streaming.runner import Pace
from firstrung.streaming.trends import stream_seniority_trends
from tests.awkward import generate_edge_case_tables
from tests.faults import stopped_at
from tests.results import assert_same_result, run_reference_sql, collect_sorted_rows
from tests.tables import (
    add_file,
    to_epoch_millis,
    make_posting,
    make_csv_records,
    update,
)

ONE_FILE_PER_BATCH = Pace(max_files_per_batch=1)
EVERY_SECOND = Pace(interval="1 second")


@pytest.mark.parametrize(
    ("name", "table", "stop_after"),
    [
        ("stream_ingest_postings", "postings_csv", "*/staging"),
        ("stream_seniority_trends", "postings", "*/live/*"),
        ("stream_ghost_alerts", "posting_updates", "*/live/ghost_alerts.parquet"),
        ("stream_ghost_mart", "posting_updates", "*/totals"),
        ("stream_ghost_mart", "posting_updates", "*/jobs"),
    ],
)
def test_stream_resumes_after_failure(
    spark, source, warehouse_dir, name, table, stop_after
):
    tables = generate_edge_case_tables(seed=2)
    first_batch, second_batch, third_batch = (
        tables[table][start::3] for start in (2, 0, 1)
    )
    source_dir = source(**tables | {table: first_batch})

    def run_stream():
        return JOBS[name](spark, source_dir, warehouse_dir, ONE_FILE_PER_BATCH)

    assert_same_result(run_stream(), run_reference_sql(name, source_dir))
    add_file(source_dir, table, second_batch)
    add_file(source_dir, table, third_batch)
    with stopped_at(stop_after, after_writing=True):
        run_stream()
    for _ in range(2):
        assert_same_result(run_stream(), run_reference_sql(name, source_dir))


def test_replayed_batch_writes_each_record_exactly_once(spark, source, warehouse_dir):
    source_dir = source(
        postings_csv=make_csv_records(
            {"postings_0.csv": ["header", "1", "not a job id"]}
        )
    )
    warehouse = Warehouse(warehouse_dir)
    with stopped_at("*/reports/*"):
        stream_ingest_postings(spark, source_dir, warehouse_dir)
    stream_ingest_postings(spark, source_dir, warehouse_dir)

    assert collect_sorted_rows(
        spark.read.parquet(warehouse.raw("postings")), "job_id"
    ) == [(1,)]
    quarantine_df = spark.read.parquet(warehouse.quarantine("postings"))
    assert collect_sorted_rows(quarantine_df, "record_no", "reason") == [
        (3, "bad_job_id")
    ]


def make_landed_records(file_number: int) -> list[dict]:
    """Build CSV records for one entry-level tech posting, using the file number as its job ID."""
    record = f"{file_number},1,Acme,Data Engineer,Entry level,,,,,,,{to_epoch_millis('2024-03-01')},"
    return make_csv_records(
        {f"postings_{file_number}.csv": ["header", record]}, first_id=10 * file_number
    )


def test_streamed_and_batch_loaded_postings_are_staged_exactly_once(
    spark, source, warehouse_dir
):
    lake_dir = source(postings_csv=make_landed_records(1))
    warehouse = Warehouse(warehouse_dir)
    warehouse.adopt(spark, lake_dir, "title_rules")
    ingest_postings(spark, lake_dir, warehouse_dir)
    add_file(lake_dir, "postings_csv", make_landed_records(2))
    add_file(lake_dir, "postings_csv", make_landed_records(3))

    def rename_then_fail(*args, rename=files.rename):
        rename(*args)
        raise OSError("stopped between two files")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="between two files"
    ):
        patch.setattr(files, "rename", rename_then_fail)
        stream_ingest_postings(spark, lake_dir, warehouse_dir)
    ingest_log_df = stream_ingest_postings(spark, lake_dir, warehouse_dir)
    assert (
        collect_sorted_rows(ingest_log_df, "accepted", "rejected", "skipped")
        == [(1, 0, 1)] * 3
    )
    assert collect_sorted_rows(stage_postings(spark, warehouse.raw_dir), "job_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_reloaded_postings_are_not_counted_twice(spark, source, warehouse_dir):
    lake_dir = source(postings_csv=make_landed_records(1))
    warehouse = Warehouse(warehouse_dir)
    warehouse.adopt(spark, lake_dir, "title_rules")

    def run_stream_and_count_checkpoints():
        counts_df = stream_seniority_trends(spark, warehouse.raw_dir, warehouse_dir)
        checkpoints = files.matching(
            spark, f"{warehouse.state('seniority_trends')}/*/offsets"
        )
        return collect_sorted_rows(counts_df, "job_count"), len(checkpoints)

    for load_number in (1, 2):
        ingest_postings(spark, lake_dir, warehouse_dir)
        assert run_stream_and_count_checkpoints() == ([(1,)], load_number)
    add_file(warehouse.raw_dir, "postings", [make_posting()])
    assert run_stream_and_count_checkpoints() == ([(2,)], 2)


def test_ghost_state_stays_bounded_and_rewrites_only_changed_buckets(
    spark, source, warehouse_dir
):
    postings = [
        make_posting(job_id=n, company_name=f"Firm {n // 2}") for n in range(200)
    ]
    source_dir = source(postings=postings)
    tables = GhostTables.within(spark, Warehouse(warehouse_dir))

    def list_active_files():
        return {
            path
            for table in vars(tables).values()
            for path in table.read().inputFiles()
        }

    stream_ghost_mart(spark, source_dir, warehouse_dir)
    files_before = list_active_files()
    for hour in range(20):
        posting_update = update(
            hour, hour, job_id=1, company_name="Firm 0", applies=41.0 + hour
        )
        add_file(source_dir, "posting_updates", [posting_update])
    mart_df = stream_ghost_mart(spark, source_dir, warehouse_dir, ONE_FILE_PER_BATCH)

    assert collect_sorted_rows(mart_df)[0] == ("Firm 0", 2, 1, 50.0, 35.0)
    assert collect_sorted_rows(
        tables.jobs.read().filter("job_id = 1"), "update_id"
    ) == [(19,)]
    assert spark.read.parquet(tables.jobs.path).filter("job_id = 1").count() == 2
    assert len(files_before - list_active_files()) == 3 < len(files_before) / 4


def test_alert_is_corrected_by_late_update_but_not_by_applicant_decrease(
    spark, source, warehouse_dir
):
    source_dir = source(posting_updates=[update(1, hour=5, applies=70.0)])
    assert collect_sorted_rows(
        stream_ghost_alerts(spark, source_dir, warehouse_dir), "update_id"
    ) == [(1,)]

    late_update = update(2, hour=-100, applies=50.0)
    add_file(
        source_dir, "posting_updates", [late_update, update(3, hour=9, applies=1.0)]
    )
    alerts_df = stream_ghost_alerts(spark, source_dir, warehouse_dir)
    assert collect_sorted_rows(
        alerts_df, "update_id", "applicant_count", "days_to_alert"
    ) == [(2, 50, 56)]


def test_ghost_mart_drops_company_that_falls_below_two_postings(
    spark, source, warehouse_dir
):
    postings = [
        make_posting(job_id=1),
        make_posting(job_id=2),
        make_posting(job_id=3, company_name="Other"),
    ]
    source_dir = source(postings=postings)
    assert collect_sorted_rows(stream_ghost_mart(spark, source_dir, warehouse_dir)) == [
        ("Acme", 2, 0, 0.0, 10.0)
    ]

    company_update = update(1, hour=0, job_id=2, company_name="Other", applies=55.0)
    add_file(source_dir, "posting_updates", [company_update])
    mart_df = stream_ghost_mart(spark, source_dir, warehouse_dir)
    assert collect_sorted_rows(mart_df) == [("Other", 2, 1, 50.0, 32.5)]


def test_trends_are_recomputed_when_title_rules_change(spark, source, warehouse_dir):
    source_dir = source(postings=[make_posting(), make_posting(title="Nurse")])
    assert collect_sorted_rows(
        stream_seniority_trends(spark, source_dir, warehouse_dir), "job_count"
    ) == [(1,)]
    add_file(
        source_dir,
        "title_rules",
        [{"keyword": "nurse", "effect": "include", "family": ""}],
    )
    assert collect_sorted_rows(
        stream_seniority_trends(spark, source_dir, warehouse_dir), "job_count"
    ) == [(2,)]


def test_stream_with_trigger_interval_runs_until_stopped(spark, source):
    source_dir = source(postings=[make_posting()])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_seniority_trends, spark, source_dir, pace=EVERY_SECOND
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                add_file(source_dir, "postings", [make_posting()])
                query.processAllAvailable()
            finally:
                query.stop()
    assert collect_sorted_rows(future.result(), "job_count") == [(2,)]
