"""Alerts for postings that cross the ghost threshold."""

from pyspark.sql import DataFrame, SparkSession

from firstrung.functions.dates import date_of_timestamp, days_between
from firstrung.functions.posting_terms import is_ghost
from firstrung.operators.merge import merge_versions
from firstrung.plans.warehouse.unified import tech_postings
from firstrung.sinks.buckets import BucketedTable
from firstrung.sinks.warehouse import Warehouse
from firstrung.sources.schemas import VERSION_ORDER
from firstrung.sources.tables import read_title_rule, stream_table
from firstrung.streaming.runner import AVAILABLE_NOW, Pace, run_stream

TABLE = "ghost_alerts"


def stream_ghost_alerts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Emit one alert per tech posting, for its earliest update with 50 or more applicants.

    A late-arriving update with an earlier event time corrects the alert; a later drop in applicants
    never retracts it. The alerts table is the only state, so none accumulates on executors. Each
    micro-batch reads only the buckets for its job IDs and rewrites those in which an alert changes.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    updates = stream_table(
        spark, source_dir, "posting_updates", pace.max_files_per_batch
    )
    tech_updates = tech_postings(
        updates, read_title_rule(spark, source_dir), keep=VERSION_ORDER
    )
    seen_date = date_of_timestamp("seen_at")
    candidates = tech_updates.filter(is_ghost()).select(
        "job_id",
        "update_id",
        "seen_at",
        "company_name",
        "job_title",
        "applicant_count",
        days_between("posted_date", seen_date).alias("days_to_alert"),
    )
    alerts = BucketedTable(spark, warehouse.live(TABLE), candidates.schema, "job_id")

    def upsert_alerts(batch_df: DataFrame, _: int) -> None:
        merge_versions(alerts, batch_df, VERSION_ORDER, latest_wins=False)

    run_stream(candidates, upsert_alerts, warehouse.state(TABLE), pace)
    return alerts.read()
