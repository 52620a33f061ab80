"""Check that posting updates apply correctly in any order and rewrite only affected data."""

from datetime import date
from pathlib import Path

import pytest

from firstrung.plans.updates.postings import posting_history, upsert_postings
from firstrung.plans.updates.trends import refresh_trends_incremental
from firstrung.sinks import buckets, files
from firstrung.sinks.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.faults import stopped_at
from tests.results import assert_same_result, run_reference_sql, collect_sorted_rows
from tests.tables import add_file, to_epoch_millis, make_posting, update

JANUARY = to_epoch_millis("2024-01-05")
APRIL = to_epoch_millis("2024-04-05")


def list_data_files(table_path: str) -> set[Path]:
    return set(Path(table_path).glob("*=*/part-*"))


def test_upsert_matches_reference_for_out_of_order_batches(
    spark, source, warehouse_dir
):
    tables = generate_edge_case_tables(seed=1)
    source_dir = source(postings=tables["postings"])
    for start in (2, 0, 1):
        add_file(source_dir, "posting_updates", tables["posting_updates"][start::3])
        merged_df = upsert_postings(spark, source_dir, warehouse_dir)
        assert_same_result(merged_df, run_reference_sql("upsert_postings", source_dir))


def test_upsert_of_disjoint_batches_from_separate_dirs_matches_single_batch(
    spark, source, warehouse_dir
):
    tables = generate_edge_case_tables(seed=1)
    postings = tables["postings"]
    updates = tables["posting_updates"]
    for start in (2, 0, 1):
        batch_dir = source(postings=postings, posting_updates=updates[start::3])
        merged_df = upsert_postings(spark, batch_dir, warehouse_dir)
    combined_dir = source(postings=postings, posting_updates=updates)
    assert_same_result(merged_df, run_reference_sql("upsert_postings", combined_dir))


def test_upsert_applies_older_version_only_after_reset(spark, source, warehouse_dir):
    newer_dir = source(
        postings=[make_posting()], posting_updates=[update(1, hour=5, applies=99.0)]
    )
    older_dir = source(
        postings=[make_posting()], posting_updates=[update(2, hour=1, applies=20.0)]
    )
    upsert_postings(spark, newer_dir, warehouse_dir)
    assert collect_sorted_rows(
        upsert_postings(spark, older_dir, warehouse_dir), "applies"
    ) == [(99.0,)]
    assert collect_sorted_rows(
        upsert_postings(spark, older_dir, warehouse_dir, reset=True), "applies"
    ) == [(20.0,)]


def test_upsert_rewrites_only_changed_bucket_once(spark, source, warehouse_dir):
    source_dir = source(
        postings=[make_posting(job_id=job_id) for job_id in range(1, 200)],
        posting_updates=[update(1, hour=5, job_id=2, applies=20.0)],
    )
    active_files_before = set(
        upsert_postings(spark, source_dir, warehouse_dir).inputFiles()
    )
    assert len(active_files_before) == buckets.MIN_BUCKETS

    add_file(source_dir, "posting_updates", [update(2, hour=4, job_id=2, applies=15.0)])
    assert (
        set(upsert_postings(spark, source_dir, warehouse_dir).inputFiles())
        == active_files_before
    )

    add_file(source_dir, "posting_updates", [update(3, hour=5, job_id=2, applies=30.0)])
    all_files_before = set(Path(warehouse_dir).rglob("part-*"))
    merged_df = upsert_postings(spark, source_dir, warehouse_dir)
    assert collect_sorted_rows(merged_df, "job_id", "applies", "update_id")[:2] == [
        (1, 10.0, None),
        (2, 30.0, 3),
    ]
    assert (
        len(set(merged_df.inputFiles()) & active_files_before)
        == len(active_files_before) - 1
    )
    assert len(set(Path(warehouse_dir).rglob("part-*")) - all_files_before) == 1


@pytest.mark.parametrize("after_writing", [False, True])
def test_interrupted_upsert_completes_on_retry(
    spark, source, warehouse_dir, after_writing
):
    source_dir = source(
        postings=[
            make_posting(job_id=1),
            make_posting(job_id=2, original_listed_time=APRIL),
        ]
    )
    table_path = Warehouse(warehouse_dir).live("postings")
    upsert_postings(spark, source_dir, warehouse_dir)
    add_file(
        source_dir,
        "posting_updates",
        [update(1, 0, job_id=1, original_listed_time=APRIL)],
    )

    with stopped_at(table_path, after_writing):
        upsert_postings(spark, source_dir, warehouse_dir)
    merged_df = upsert_postings(spark, source_dir, warehouse_dir)
    assert collect_sorted_rows(merged_df, "job_id", "original_listed_time") == [
        (1, APRIL),
        (2, APRIL),
    ]
    assert all(
        path.name.startswith("slot=")
        for path in Path(table_path).iterdir()
        if path.is_dir()
    )


def test_upsert_recovers_from_truncated_manifest_without_data_loss(
    spark, source, warehouse_dir
):
    postings = [make_posting(job_id=1), make_posting(job_id=2)]
    source_dir = source(
        postings=postings, posting_updates=[update(1, hour=0, job_id=1)]
    )
    table_path = Warehouse(warehouse_dir).live("postings")
    upsert_postings(spark, source_dir, warehouse_dir)

    add_file(source_dir, "posting_updates", [update(2, hour=1, job_id=1)])
    with stopped_at(table_path, after_writing=True):
        upsert_postings(spark, source_dir, warehouse_dir)
    # Deliberately truncate the third manifest to simulate a failure mid-write.
    files.write_text(spark, f"{table_path}/_manifest-1", '{"number": 3, "buck')
    recovered_df = upsert_postings(spark, source(), warehouse_dir)
    assert collect_sorted_rows(recovered_df, "job_id", "update_id") == [
        (1, 1),
        (2, None),
    ]
    merged_df = upsert_postings(spark, source_dir, warehouse_dir)
    assert collect_sorted_rows(merged_df, "job_id", "update_id") == [(1, 2), (2, None)]


def test_bucket_count_grows_with_table_size(spark, source, warehouse_dir, monkeypatch):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 20)
    new_jobs = [update(job_id, hour=0, job_id=job_id) for job_id in range(600)]
    merged_df = upsert_postings(spark, source(posting_updates=new_jobs), warehouse_dir)
    assert len(merged_df.inputFiles()) == 30
    assert collect_sorted_rows(merged_df, "job_id") == list(zip(range(600)))


def test_refresh_rewrites_only_changed_date_partitions(spark, source, warehouse_dir):
    postings = [
        make_posting(job_id=1, original_listed_time=JANUARY),
        make_posting(job_id=2),
    ]
    source_dir = source(postings=postings)
    table_path = Warehouse(warehouse_dir).live("daily_counts")
    refresh_trends_incremental(spark, source_dir, warehouse_dir)
    files_before = list_data_files(table_path)

    add_file(
        source_dir,
        "posting_updates",
        [update(1, 0, job_id=2, original_listed_time=APRIL)],
    )
    with stopped_at(table_path, after_writing=True):
        refresh_trends_incremental(spark, source_dir, warehouse_dir)
    report_rows = collect_sorted_rows(
        refresh_trends_incremental(spark, source_dir, warehouse_dir)
    )
    files_after = list_data_files(table_path)

    stored_rows = collect_sorted_rows(
        spark.read.parquet(table_path), "posted_date", "job_count"
    )
    assert stored_rows == [(date(2024, 1, 5), 1), (date(2024, 4, 5), 1)]
    assert {path.parent.name for path in files_before & files_after} == {
        "posted_date=2024-01-05"
    }
    assert (
        collect_sorted_rows(
            refresh_trends_incremental(spark, source_dir, warehouse_dir)
        )
        == report_rows
    )
    assert list_data_files(table_path) == files_after


def test_refresh_rebuilds_baseline_when_title_rules_change(
    spark, source, warehouse_dir
):
    source_dir = source(postings=[make_posting(), make_posting(title="Nurse")])
    assert collect_sorted_rows(
        refresh_trends_incremental(spark, source_dir, warehouse_dir), "job_count"
    ) == [(1,)]
    add_file(
        source_dir,
        "title_rules",
        [{"keyword": "nurse", "effect": "include", "family": ""}],
    )
    assert collect_sorted_rows(
        refresh_trends_incremental(spark, source_dir, warehouse_dir), "job_count"
    ) == [(2,)]


def test_history_starts_new_validity_period_when_values_revert(
    spark, source, warehouse_dir
):
    titles_by_hour = {
        0: "A",
        0.5: "A",
        1: "A",
        1.2: "B",
        1.4: "A",
        9: "A",
        10: None,
        11: None,
    }
    updates = [
        update(update_id, hour, title=title, applies=float(update_id))
        for update_id, (hour, title) in enumerate(titles_by_hour.items())
    ]
    posting_history(spark, source(posting_updates=updates * 2), warehouse_dir)

    history_df = spark.read.parquet(Warehouse(warehouse_dir).mart("posting_history"))
    timestamps = [posting_update["seen_at"] for posting_update in updates]
    assert collect_sorted_rows(
        history_df, "valid_from", "valid_to", "title", "versions", "applicant_count"
    ) == [
        (timestamps[0], timestamps[3], "A", 3, 2),
        (timestamps[3], timestamps[4], "B", 1, 3),
        (timestamps[4], timestamps[6], "A", 2, 5),
        (timestamps[6], None, None, 2, 7),
    ]


def test_history_handles_burst_of_updates_for_one_job(spark, source):
    def make_title(update_id):
        return "Steady" if 3000 < update_id < 12_000 else f"Title {update_id // 7 % 3}"

    burst_updates = [
        update(update_id, update_id // 2 / 1e5, title=make_title(update_id))
        for update_id in range(20_000)
    ]
    source_dir = source(posting_updates=[*burst_updates, update(-1, hour=0, job_id=2)])
    history_df = posting_history(spark, source_dir)
    assert_same_result(history_df, run_reference_sql("posting_history", source_dir))
